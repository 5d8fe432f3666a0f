"""Distinct counts, quantiles and frequent values, computed with mergeable aggregates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.functions.aggregates import rollup_level
from offermill.functions.literals import create_literal_df
from offermill.functions.times import HOUR, period_start, utc_date, utc_hour

QUANTILES = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def unique_sessions(offers: DataFrame, lg_config_k: int = 11) -> DataFrame:
    """Roll up offer counts and approximate distinct sessions by category, date and hour.

    HyperLogLog sketches are built once per category and hour, then merged for the coarser levels.
    The relative standard error is about ``1 / sqrt(2 ** lg_config_k)``.
    """
    # Hash the session ID because the sketch ignores empty strings.
    session_hash = F.when(F.isnotnull("session_id"), F.xxhash64("session_id"))
    hourly_df = offers.groupBy(
        "category", period_start("event_ts", HOUR).alias("start")
    ).agg(
        F.count("*").alias("offers"),
        F.hll_sketch_agg(session_hash, lg_config_k).alias("sessions"),
    )
    level = rollup_level(["hour", "day", "category", "total"])
    return (
        hourly_df.withColumns({"date": utc_date("start"), "hour": utc_hour("start")})
        .rollup("category", "date", "hour")
        .agg(
            level.alias("level"),
            F.sum("offers").alias("offers"),
            F.hll_sketch_estimate(F.hll_union_agg("sessions")).alias("unique_sessions"),
        )
        .select("level", "category", "date", "hour", "offers", "unique_sessions")
    )


def price_quantiles(
    offers: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute each category's price range and quantiles, with a rank error of about ``1 / accuracy``."""
    estimates = F.percentile_approx("price_rub", list(quantiles.values()), accuracy)
    return (
        offers.filter(F.isnotnull("price_rub"))
        .groupBy("category")
        .agg(
            F.count("*").alias("offers"),
            F.min("price_rub").alias("min_price"),
            F.max("price_rub").alias("max_price"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], inverse_support: int = 100
) -> DataFrame:
    """Return each string column's values that occur in at least ``1 / inverse_support`` of non-null rows.

    Counts are exact, and each list has at most ``inverse_support`` values.
    """
    counts_df = (
        df.unpivot([], list(columns), "field_name", "value")
        .filter(F.isnotnull("value"))
        .groupBy("field_name", "value")
        .agg(F.count("*").alias("rows"))
    )
    zero_counts_df = create_literal_df(
        df.sparkSession, [(name, None, 0) for name in columns], dict(counts_df.dtypes)
    )
    counts_df = counts_df.unionByName(zero_counts_df)
    totals_df = counts_df.groupBy("field_name").agg(F.sum("rows").alias("total"))
    is_frequent = F.isnotnull("value") & (
        F.col("rows") * inverse_support >= F.col("total")
    )
    frequent_items = F.sort_array(
        F.collect_list(F.when(is_frequent, F.struct("value", "rows")))
    )
    # Safe to broadcast: totals_df has one row per column.
    return (
        counts_df.join(F.broadcast(totals_df), "field_name")
        .groupBy("field_name", "total")
        .agg(
            frequent_items["value"].alias("frequent_values"),
            frequent_items["rows"].alias("estimated_rows"),
        )
    )
