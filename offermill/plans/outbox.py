"""Jobs that encode, publish and export the pending records in a producer's outbox."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.operators import encoding
from offermill.operators.parsing import parse_json
from offermill.producer import publish
from offermill.sinks import exports
from offermill.sources import files
from offermill.sources.tables import read_table
from offermill.sources.topics import FolderTopic
from offermill.workspace import new_scratch_path


def scrub_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove invalid UTF-8 from names and text payloads, and count the bytes removed."""
    return encoding.measure_sanitization_loss(
        encoding.flatten_outbox(read_table(spark, data_dir, "outbox"))
    )


def routing_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routing key that each record would be published with."""
    return _read_outbox_records(spark, data_dir).select(
        "counter", encoding.routing_key().alias("routing_key")
    )


def encode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each record to its message value, which is null for unsupported payload kinds."""
    messages = encoding.encode_messages(_read_outbox_records(spark, data_dir))
    return messages.select("counter", "payload_kind", "msg_value")


def wrap_raw_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert records and malformed text payloads to valid JSON for JSON-only consumers."""
    wrapped_payloads = encoding.wrap_raw_payloads(_read_outbox_records(spark, data_dir))
    return parse_json(wrapped_payloads, "wrapped", {"raw": "string"}).select(
        "counter",
        "wrapped",
        _count_json_fields("wrapped"),
        F.col("raw").alias("raw_text"),
    )


def sink_keyed_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sanitize, key, encode and publish the outbox; return the messages with parsed fields."""
    topic = FolderTopic(spark, output or new_scratch_path(spark, "topic"))
    publish(_read_outbox_records(spark, data_dir), topic)
    is_record = encoding.has_payload_kind(encoding.RECORD)
    msg_value = F.col("msg_value")
    messages = topic.read().withColumn(
        "json", F.when(is_record, msg_value.cast("string"))
    )
    return parse_json(messages, "json", {"product_name": "string"}).select(
        "counter",
        F.col("msg_key").cast("string"),
        "msg_value",
        _count_json_fields("json"),
        "product_name",
        F.when(~is_record, msg_value).alias("raw_value"),
    )


def export_jsonl(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export JSON Lines, passing malformed text through; return each line with parsed fields."""
    path = output or new_scratch_path(spark, "jsonl")
    exports.write_jsonl(_read_outbox_records(spark, data_dir), path)
    field_types = {
        "record_id": "string",
        "product_name": "string",
        "price_rub": "bigint",
    }
    is_parsed = F.isnull("defect")
    line = F.col("line")
    return parse_json(files.read_lines(spark, path), "line", field_types).select(
        line,
        _count_json_fields(F.when(is_parsed, line)),
        *field_types,
        F.when(~is_parsed, line).alias("raw_text"),
    )


def export_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the records as unquoted CSV with a header."""
    path = output or new_scratch_path(spark, "csv")
    exports.write_csv(_read_outbox_records(spark, data_dir), path)
    return files.read_csv(spark, path)


def export_parquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the records as typed Parquet files, preserving injected faults."""
    path = output or new_scratch_path(spark, "parquet")
    exports.write_parquet(_read_outbox_records(spark, data_dir), path)
    return files.read_parquet(spark, path)


def export_json_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export paginated JSON documents of 1000 records each, with a record count and timestamp."""
    path = output or new_scratch_path(spark, "pages")
    exports.write_pages(_read_outbox_records(spark, data_dir), path)
    return files.read_pages(spark, path)


def _read_outbox_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.sanitize_utf8_records(
        encoding.flatten_outbox(read_table(spark, data_dir, "outbox"))
    )


def _count_json_fields(json_col: Column | str) -> Column:
    return F.array_size(F.json_object_keys(json_col)).alias("field_count")
