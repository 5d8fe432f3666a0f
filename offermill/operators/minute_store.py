"""Maintenance of the append-only minute table, which may hold duplicates and partial aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.functions.aggregates import rollup_level
from offermill.functions.times import utc_date
from offermill.operators.cleaning import (
    conform_to_schema,
    fill_numeric_nulls,
    sanitize_strings,
)
from offermill.operators.sales import filter_sales_offers, minute_stats
from offermill.schemas import MINUTE_STATS

MINUTE_KEY = ("event_time", "category", "marketplace")


def compact_minutes(df: DataFrame) -> DataFrame:
    """Deduplicate retried writes and merge partial aggregates into one row per key."""
    weighted_price = F.try_divide(
        F.sum(F.expr("avg_price * transactions")), F.sum("transactions")
    )
    return (
        df.distinct()
        .groupBy(*MINUTE_KEY)
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("revenue").alias("revenue"),
            F.coalesce(weighted_price, F.lit(0.0)).alias("avg_price"),
            F.sum("anomalies_count").alias("anomalies_count"),
            F.count("*").alias("lines"),
        )
    )


def revenue_rollup(df: DataFrame) -> DataFrame:
    """Aggregate by UTC date, category and marketplace, with subtotals and a grand total."""
    level = rollup_level(["marketplace", "category", "day", "total"])
    metrics = {
        "transactions": F.sum("transactions"),
        "revenue": F.sum("revenue"),
        "revenue_per_transaction": F.try_divide(
            F.sum("revenue"), F.sum("transactions")
        ),
        "active_minutes": F.count_distinct("event_time"),
    }
    return (
        df.select("line_id", *MINUTE_KEY, "transactions", "revenue")
        .distinct()
        .withColumn("date", utc_date("event_time"))
        .rollup("date", "category", "marketplace")
        .agg(
            level.alias("level"),
            *[metric.alias(name) for name, metric in metrics.items()]
        )
        .select("level", "date", "category", "marketplace", *metrics)
    )


def recompute_minutes(history: DataFrame) -> DataFrame:
    """Recompute minute stats from stored offers, sanitizing first so keys match the table's."""
    minutes = minute_stats(sanitize_strings(filter_sales_offers(history)))
    return conform_to_schema(fill_numeric_nulls(minutes), MINUTE_STATS)


def upsert_minutes(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert ``fresh`` into ``stored``, replacing all rows with the same key (null-safe match).

    Upserted rows get an ``origin`` of ``replaced`` or ``inserted``. Other rows are unchanged.
    """
    key = F.struct(*MINUTE_KEY).alias("key")
    stored = stored.select("*", key)
    fresh = fresh.select("*", key)
    existing_keys = stored.select("key", F.lit("replaced").alias("origin")).distinct()
    upserts = fresh.join(existing_keys, "key", "left").fillna({"origin": "inserted"})
    return stored.join(fresh, "key", "left_anti").unionByName(upserts).drop("key")
