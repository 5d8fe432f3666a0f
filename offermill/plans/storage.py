"""Jobs that populate and maintain the result tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.functions.times import DAY, periods_since_epoch
from offermill.operators import minute_store, sales
from offermill.operators.cleaning import clean_for_store
from offermill.schemas import ANOMALIES, HOURLY_TRENDS, MINUTE_STATS, RESULT_TABLES
from offermill.sinks.day_tables import DayPartitionedTable
from offermill.sinks.sorted_files import (
    read_with_positions,
    with_positions,
    write_sorted,
)
from offermill.sinks.sql_dump import write_inserts
from offermill.sinks.stores import ParquetStore
from offermill.sinks.strict import load_with_constraints
from offermill.sinks.upserts import UpsertTable
from offermill.sources.tables import read_table
from offermill.streaming.analytics import summarize_store
from offermill.streaming.deliveries import (
    ANOMALIES_BY_ARRIVAL,
    append_anomalies_by_arrival,
)
from offermill.workspace import new_scratch_path


def sink_create_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create the store and its tables, seed them once from the archive, and return a summary.

    If ``database`` is given, the tables are registered under it in the Spark catalog.
    """
    offers = read_table(spark, data_dir, "offer_archive")
    sales_offers = sales.filter_sales_offers(offers)
    store = ParquetStore(spark, output or new_scratch_path(spark, "store"), database)
    store.set_up(RESULT_TABLES)
    store.append(MINUTE_STATS, sales.minute_stats(sales_offers), commit_id="archive")
    store.append(HOURLY_TRENDS, sales.hourly_trends(sales_offers), commit_id="archive")
    store.append(ANOMALIES, sales.select_anomalies(offers), commit_id="archive")
    return summarize_store(store)


def sink_row_fallback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load anomalies into a table with constraints, quarantining only the rejected rows."""
    anomalies = _read_clean_anomalies(spark, data_dir).withColumn(
        "price", F.expr("double(price)")
    )
    path = output or new_scratch_path(spark, "strict")
    tables = load_with_constraints(anomalies, ANOMALIES, path)
    combined_df = tables["stored"].unionByName(
        tables["rejects"], allowMissingColumns=True
    )
    return combined_df.selectExpr(
        "row_id", "refused_column IS NULL AS stored", "refused_column"
    )


def render_inserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Dump anomalies as safely escaped INSERT statements of up to 1000 rows."""
    path = output or new_scratch_path(spark, "inserts")
    return write_inserts(_read_clean_anomalies(spark, data_dir), ANOMALIES.name, path)


def sorted_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the minute table in sort-key order and return its rows with their file positions."""
    minutes_df = read_table(spark, data_dir, "minute_store")
    path = output or new_scratch_path(spark, "sorted")
    write_sorted(minutes_df, MINUTE_STATS.sort_by, path)
    return read_with_positions(spark, path, minutes_df.schema)


def compact_minute_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sorted copy of the minute table with one row per key."""
    compacted = minute_store.compact_minutes(
        read_table(spark, data_dir, "minute_store")
    )
    path = output or new_scratch_path(spark, "compacted")
    write_sorted(compacted, MINUTE_STATS.sort_by, path)
    return spark.read.schema(compacted.schema).parquet(path)


def backfill_minute_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute minute stats from the archive and upsert them into a copy of the minute table.

    Only the day partitions covered by the archive are rewritten. Rerunning the job on the same
    ``output`` produces the same metrics, even after an interrupted run.
    """
    existing_df = read_table(spark, data_dir, "minute_store").select(
        *MINUTE_STATS.columns, F.lit("kept").alias("origin")
    )
    path = output or new_scratch_path(spark, "backfilled")
    table = UpsertTable(
        spark,
        path,
        existing_df.schema,
        partition=periods_since_epoch("event_time", DAY),
    )
    table.initialize(existing_df)
    recomputed_df = minute_store.recompute_minutes(
        read_table(spark, data_dir, "offer_archive")
    )
    table.upsert(recomputed_df, minute_store.upsert_minutes)
    return table.read()


def maintain_anomaly_store(
    spark: SparkSession, data_dir: str, output: str | None = None, keep_days: int = 5
) -> DataFrame:
    """Partition anomalies by arrival day, compact closed partitions and expire old ones.

    Returns the remaining rows with their file positions. Rerunning the job on the same ``output``
    is a no-op.
    """
    table = DayPartitionedTable(
        spark, output or new_scratch_path(spark, "anomaly-days"), ANOMALIES_BY_ARRIVAL
    )
    append_anomalies_by_arrival(read_table(spark, data_dir, "offer_archive"), table)
    table.maintain(keep_days, rows_per_file=100_000)
    return with_positions(table.read())


def _read_clean_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    offers = read_table(spark, data_dir, "offer_archive")
    return clean_for_store(sales.select_anomalies(offers, keep=["row_id"]))
