"""Sales metrics. Each offer counts as one transaction, and its price as revenue.

``time_col`` is the event time column. The per-minute and hourly aggregations support both batch
and streaming input; streams also pass the ``watermarked`` column used to finalize the windows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from offermill.functions.aggregates import sum_or_zero
from offermill.functions.labels import is_anomalous, is_normal
from offermill.functions.times import HOUR, MINUTE, period_start, utc_date, utc_hour

# Relative standard error of the approximate session count in streaming queries.
SESSION_COUNT_RSD = 0.05


def filter_sales_offers(offers: DataFrame, time_col: str = "event_ts") -> DataFrame:
    """Return the offers included in sales metrics: those labelled normal with an event time."""
    return offers.filter(is_normal() & F.isnotnull(time_col))


def minute_stats(
    offers: DataFrame,
    time_col: str = "event_ts",
    by: Sequence[str] = ("category", "marketplace"),
    watermarked: str | None = None,
) -> DataFrame:
    """Aggregate transactions, revenue and average price per minute.

    Revenue and average price are null if no offer in the group has a price.
    """
    minute_df = _group_by_period(offers, time_col, MINUTE, by, watermarked).agg(
        F.count("*").alias("transactions"),
        F.sum("price_rub").alias("revenue"),
        F.avg("price_rub").alias("avg_price"),
    )
    return minute_df.selectExpr(
        "start AS event_time", *by, "transactions", "revenue", "avg_price"
    )


def hourly_trends(
    offers: DataFrame,
    time_col: str = "event_ts",
    session_rsd: float | None = None,
    watermarked: str | None = None,
) -> DataFrame:
    """Aggregate prices, revenue, transactions and distinct sessions per UTC hour and category.

    The session count is exact unless ``session_rsd`` is given. Streaming queries require the
    approximate count, whose state has a fixed size.
    """
    if session_rsd is None:
        session_count = F.count_distinct("session_id")
    else:
        session_count = F.approx_count_distinct("session_id", session_rsd)
    metrics = {
        "avg_price": F.avg("price_rub"),
        "total_revenue": F.sum("price_rub"),
        "transactions_count": F.count("*"),
        "unique_sessions": session_count,
    }
    hourly_df = _group_by_period(offers, time_col, HOUR, ["category"], watermarked).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    return hourly_df.select(
        utc_date("start").alias("date"),
        utc_hour("start").alias("hour"),
        "category",
        *metrics,
    )


def select_anomalies(
    offers: DataFrame, time_col: str = "event_ts", keep: Sequence[str] = ()
) -> DataFrame:
    """Project anomalous offers to the anomalies table schema, without cleaning their values."""
    return offers.filter(is_anomalous()).selectExpr(
        *keep,
        f"{time_col} AS timestamp",
        "data_quality AS anomaly_type",
        "product_name",
        "price_rub AS price",
        "category",
    )


def minute_stats_with_anomalies(
    offers: DataFrame, time_col: str = "event_ts"
) -> DataFrame:
    """Compute per-minute metrics for normal offers, plus the anomaly count for the same keys."""
    normal_price = F.when(is_normal(), F.col("price_rub"))
    return (
        offers.filter(F.isnotnull("data_quality") & F.isnotnull(time_col))
        .groupBy(
            period_start(time_col, MINUTE).alias("event_time"),
            "category",
            "marketplace",
        )
        .agg(
            F.count_if(is_normal()).alias("transactions"),
            sum_or_zero(normal_price).cast("double").alias("revenue"),
            F.coalesce(F.avg(normal_price), F.lit(0.0)).alias("avg_price"),
            F.count_if(is_anomalous()).alias("anomalies_count"),
        )
    )


def top_products(
    offers: DataFrame, top_n: int = 10, time_col: str = "event_ts"
) -> DataFrame:
    """Return the top products by revenue per UTC date and category, with their revenue share.

    Each group's subtotal is computed with its products and ranked ahead of them, as ``place`` 0.
    It therefore survives the top-N limit Spark applies per task before the shuffle, so no join is
    needed.
    """
    group_cols = ["date", "category"]
    dated_df = offers.withColumn("date", utc_date(time_col))
    sales_df = dated_df.filter(
        F.isnotnull(time_col) & F.isnotnull("product_id") & F.isnotnull("price_rub")
    )
    totals_df = sales_df.groupingSets(
        [[*group_cols, "product_id"], group_cols], *group_cols, "product_id"
    ).agg(F.sum("price_rub").alias("revenue"), F.count("*").alias("transactions"))
    group_window = Window.partitionBy(*group_cols)
    rank_window = group_window.orderBy(
        F.isnotnull("product_id"), F.desc("revenue"), "product_id"
    )
    group_revenue = F.first("revenue").over(group_window.orderBy("rank"))
    return (
        totals_df.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n + 1)
        .withColumn("revenue_share", F.try_divide("revenue", group_revenue))
        .filter("rank > 1")
        .selectExpr(
            *group_cols,
            "rank - 1 AS place",
            "product_id",
            "revenue",
            "transactions",
            "revenue_share",
        )
    )


def count_rows_per_delivery(offers: DataFrame) -> DataFrame:
    """Count the rows that each batch (``batch_id``), processed alone, produces per target table."""
    is_sale = is_normal() & F.isnotnull("event_ts")
    minute_df = offers.groupBy(
        "batch_id",
        F.when(is_sale, period_start("event_ts", MINUTE)).alias("minute"),
        *[
            F.when(is_sale, F.col(name)).alias(name)
            for name in ("category", "marketplace")
        ],
    ).agg(
        F.count_if(is_anomalous()).alias("anomalies"),
        F.count_if(F.isnull("data_quality")).alias("rejects"),
    )
    hourly_key = F.when(
        F.isnotnull("minute"), F.struct(period_start("minute", HOUR), "category")
    )
    batch_counts_df = minute_df.groupBy("batch_id").agg(
        F.count("minute").alias("minute_stats"),
        F.count_distinct(hourly_key).alias("hourly_trends"),
        F.sum("anomalies").alias("anomalies"),
        F.sum("rejects").alias("rejects"),
    )
    return batch_counts_df.unpivot("batch_id", None, "target_table", "row_count")


def preview_deliveries(anomalies: DataFrame, limit: int = 2) -> DataFrame:
    """Return each batch's first ``limit`` rows by timestamp, then ``row_id``, ranked in ``place``."""
    batch_window = Window.partitionBy("batch_id").orderBy(
        F.asc_nulls_last("timestamp"), "row_id"
    )
    ranked_df = anomalies.withColumn("place", F.row_number().over(batch_window))
    return ranked_df.filter(F.col("place") <= limit)


def _group_by_period(
    offers: DataFrame,
    time_col: str,
    period_micros: int,
    by: Sequence[str],
    watermarked: str | None,
) -> GroupedData:
    window_cols = (
        [F.window(watermarked, f"{period_micros} microseconds")] if watermarked else []
    )
    return offers.groupBy(
        *window_cols, period_start(time_col, period_micros).alias("start"), *by
    )
