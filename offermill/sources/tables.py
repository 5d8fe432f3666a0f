"""Input tables. Each is a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, Row, SparkSession

from offermill.schemas import CATALOG_FIELDS, RECORD_FIELDS, STORED_OFFER_FIELDS, ddl

MAX_CONFIG_ROWS = 100_000

_UNLABELLED_OFFER_FIELDS = {
    k: v for k, v in STORED_OFFER_FIELDS.items() if k != "data_quality"
}
_OUTBOX_RECORD_FIELDS = {**RECORD_FIELDS, "product_name": "binary"}

SCHEMAS = {
    "topic_messages": "message_id bigint, msg_key binary, msg_value binary, broker_ts timestamp",
    "delivery_log": (
        "counter bigint, run_id bigint, record_id string, routing_key string,"
        " sent_at timestamp, ok boolean, error_text string"
    ),
    "fault_log": (
        "counter bigint, fault_type string, record_id string, error_text string,"
        " logged_at timestamp"
    ),
    "offer_archive": (
        f"row_id bigint, batch_id bigint, received_at timestamp, {ddl(STORED_OFFER_FIELDS)}"
    ),
    "outbox": (
        f"counter bigint, payload_kind string, offer struct<{ddl(_OUTBOX_RECORD_FIELDS)}>,"
        " absent_fields array<string>, raw_bytes binary"
    ),
    "base_offers": f"counter bigint, clock timestamp, {ddl(_UNLABELLED_OFFER_FIELDS)}",
    "offer_slots": "counter bigint, clock timestamp",
    "minute_store": (
        "line_id bigint, event_time timestamp, category string, marketplace string,"
        " transactions bigint, revenue double, avg_price double, anomalies_count bigint"
    ),
    "product_catalog": ddl(CATALOG_FIELDS),
    "pick_lists": "pick string, list_name string",
    "fault_profiles": (
        "entry_id bigint, profile_name string, fault_name string, weight double, fault_rule string"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,"
        " o_orderdate timestamp_ntz, o_orderpriority string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the table in place. Files added to its directory are picked up in later batches."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path, but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def collect_config_rows(config_df: DataFrame) -> list[Row]:
    """Collect a config table to the driver, raising if it exceeds ``MAX_CONFIG_ROWS``."""
    rows = config_df.take(MAX_CONFIG_ROWS + 1)
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(f"a table of settings may have at most {MAX_CONFIG_ROWS} rows")
    return rows
