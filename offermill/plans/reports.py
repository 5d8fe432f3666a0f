"""Sales reports over historical data."""

from pyspark.sql import DataFrame, SparkSession

from offermill.functions.labels import is_normal
from offermill.operators import cleaning, minute_store, sales, summaries
from offermill.schemas import ANOMALIES
from offermill.sources.tables import read_table
from offermill.streaming import transforms


def minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, revenue and average price by minute, category and marketplace."""
    return sales.minute_stats(_read_sales_offers(spark, data_dir))


def topic_minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute statistics from raw messages, including late offers and latest windows."""
    return transforms.minute_stats(read_table(spark, data_dir, "topic_messages"))


def minute_stats_with_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute statistics with the anomaly count for the same minute and group."""
    return sales.minute_stats_with_anomalies(
        read_table(spark, data_dir, "offer_archive")
    )


def hourly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices, revenue, transactions and exact session counts by hour and category."""
    return sales.hourly_trends(_read_sales_offers(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each day and category."""
    return sales.top_products(_read_sales_offers(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored per-minute statistics by day, with subtotals and a grand total."""
    return minute_store.revenue_rollup(read_table(spark, data_dir, "minute_store"))


def unique_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sessions by hour, day, category and overall. Counts are not additive."""
    return summaries.unique_sessions(_read_sales_offers(spark, data_dir))


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's median and tail price quantiles, which are robust to outliers."""
    offers = read_table(spark, data_dir, "offer_archive")
    return summaries.price_quantiles(offers.filter(is_normal()))


def heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products, marketplaces and sessions that account for at least 1% of all offers."""
    offers = read_table(spark, data_dir, "offer_archive")
    return summaries.frequent_values(
        offers, ["product_id", "marketplace", "session_id"]
    )


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each delivery batch contributes to each target table."""
    return sales.count_rows_per_delivery(read_table(spark, data_dir, "offer_archive"))


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of two cleaned anomalies per delivery batch."""
    offers = read_table(spark, data_dir, "offer_archive")
    preview = sales.preview_deliveries(
        sales.select_anomalies(offers, keep=["batch_id", "row_id"])
    )
    cleaned_preview = cleaning.fill_numeric_nulls(cleaning.sanitize_strings(preview))
    return cleaned_preview.select("batch_id", "place", "row_id", *ANOMALIES.columns)


def _read_sales_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.filter_sales_offers(read_table(spark, data_dir, "offer_archive"))
