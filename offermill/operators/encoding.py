"""Serialize producer records as messages, lines and documents.

A *records* DataFrame has a ``counter``, one column per offer field, and these envelope columns:

* ``payload_kind``: ``record`` for an offer, ``text`` or ``bytes`` for a raw payload; any other
  kind cannot be sent;
* ``absent_fields``: the fields omitted from a record, as opposed to set to null;
* ``raw_bytes``: the raw payload.

The encoders expect valid UTF-8, which ``sanitize_utf8_records`` provides.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.functions.json_text import finite_or_null, to_json_object, to_json_string
from offermill.functions.reuse import memoize
from offermill.functions.text import remove_invalid_utf8
from offermill.functions.times import format_iso_timestamp
from offermill.operators.cleaning import sanitize_utf8_columns
from offermill.operators.ordering import SlicedOrdering
from offermill.schemas import OFFER_FIELDS, RECORD_FIELDS, quoted

RECORD, TEXT, BYTES = "record", "text", "bytes"
PAGE_SIZE = 1000

# Envelope values for an uncorrupted record, as SQL expressions.
ENVELOPE_DEFAULTS = {
    "payload_kind": f"'{RECORD}'",
    "absent_fields": "CAST(array() AS array<string>)",
    "raw_bytes": "X''",
}


def has_payload_kind(*kinds: str) -> Column:
    return F.col("payload_kind").isin(*kinds)


def with_envelope(
    df: DataFrame, columns: Iterable[str] = ENVELOPE_DEFAULTS
) -> DataFrame:
    """Add any missing envelope columns with their default values."""
    missing = {
        name: F.expr(ENVELOPE_DEFAULTS[name])
        for name in columns
        if name not in df.columns
    }
    return df.withColumns(missing) if missing else df


def nullify_absent_fields(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Set each given column to null in rows that list it in ``absent_fields``."""
    return df.withColumns(_nullify_absent_fields(tuple(columns)))


def flatten_outbox(outbox: DataFrame) -> DataFrame:
    """Flatten an outbox's nested offers into records, handling nulls in the envelope."""
    records = outbox.selectExpr(
        "counter",
        "offer.*",
        "payload_kind",
        "coalesce(array_except(absent_fields, array(NULL)), array()) AS absent_fields",
        "coalesce(raw_bytes, X'') AS raw_bytes",
    )
    return nullify_absent_fields(records, RECORD_FIELDS)


def sanitize_utf8_records(
    records: DataFrame, fields: Iterable[str] = ("product_name",)
) -> DataFrame:
    """Remove invalid UTF-8 from the given fields and from text payloads."""
    return sanitize_utf8_columns(records, fields).withColumn(
        "raw_bytes", _scrub_payload()
    )


def measure_sanitization_loss(records: DataFrame) -> DataFrame:
    """Return each sanitized product name or text payload, with the number of bytes dropped."""
    source = F.when(
        has_payload_kind(RECORD), F.col("product_name").cast("binary")
    ).when(has_payload_kind(TEXT), F.col("raw_bytes"))
    return (
        records.withColumn("source", source)
        .withColumn("clean_text", remove_invalid_utf8(F.col("source")))
        .selectExpr(
            "counter",
            "payload_kind",
            "clean_text",
            "coalesce(octet_length(source) - octet_length(clean_text), 0) AS dropped_bytes",
        )
    )


def routing_key() -> Column:
    """Return the first non-empty value of marketplace and product ID, or null for raw payloads."""
    key = F.expr("coalesce(nullif(marketplace, ''), nullif(product_id, ''))")
    return F.when(has_payload_kind(RECORD), key)


def encode_messages(records: DataFrame) -> DataFrame:
    """Add binary ``msg_key`` and ``msg_value``. The value is null for unknown payload kinds."""
    return records.withColumns(_build_message_columns(_get_record_fields(records)))


def to_json_lines(records: DataFrame) -> DataFrame:
    """Return one ``line`` per record or text payload.

    Malformed text is passed through, with line breaks replaced by spaces.
    """
    return _encode_as_text(
        records, "line", F.translate(_decode_raw_bytes(), "\r\n", "  ")
    )


def wrap_raw_payloads(records: DataFrame) -> DataFrame:
    """Return a ``wrapped`` JSON object per record or text payload, with text under ``raw``."""
    return _encode_as_text(
        records, "wrapped", to_json_object({"raw": _decode_raw_bytes()})
    )


def to_json_pages(records: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate records and text payloads by counter into JSON documents of ``page_size`` items."""
    items = _encode_as_text(records, "item", to_json_string(_decode_raw_bytes()))
    pages = (
        SlicedOrdering(items, ["counter"])
        .numbered(items, "place")
        .groupBy(F.expr(f"(place - 1) div {page_size} + 1").alias("page_no"))
        .agg(
            F.count("*").cast("int").alias("record_count"),
            F.min("counter").alias("first_counter"),
            F.max("counter").alias("last_counter"),
            F.sort_array(F.collect_list(F.struct("counter", "item")))["item"].alias(
                "items"
            ),
        )
    )
    prefix = F.format_string(
        '{"count":%s,"generated_at":"%s","records":[',
        "record_count",
        format_iso_timestamp(F.current_timestamp()),
    )
    document = F.concat(prefix, F.array_join("items", ","), F.lit("]}"))
    return pages.withColumn("document", document).drop("items")


def to_csv_lines(records: DataFrame) -> DataFrame:
    """Return an unquoted CSV ``line`` per record. In cells, commas become ``;`` and LF a space."""

    def format_cell(name: str, data_type: str) -> Column:
        text_sql = (
            f"to_json({name})" if data_type.startswith("struct") else f"string({name})"
        )
        return F.expr(
            rf"coalesce(replace(replace({text_sql}, ',', ';'), '\n', ' '), '')"
        )

    cells = [format_cell(name, data_type) for name, data_type in RECORD_FIELDS.items()]
    return records.filter(has_payload_kind(RECORD)).select(
        F.concat_ws(",", *cells).alias("line")
    )


def to_typed_rows(records: DataFrame) -> DataFrame:
    """Return records as flat typed rows, keeping corrupted values and excluding raw payloads."""
    return records.filter(has_payload_kind(RECORD)).select(
        "counter", *OFFER_FIELDS, "_metadata.*"
    )


def _encode_as_text(
    records: DataFrame, output_col: str, encoded_text: Column
) -> DataFrame:
    encoded = F.when(
        has_payload_kind(RECORD), _record_to_json(_get_record_fields(records))
    ).otherwise(encoded_text)
    return records.filter(has_payload_kind(RECORD, TEXT)).select(
        "counter", encoded.alias(output_col)
    )


def _get_record_fields(records: DataFrame) -> tuple[str, ...]:
    return tuple(name for name in RECORD_FIELDS if name in records.columns)


@memoize
def _nullify_absent_fields(columns: tuple[str, ...]) -> dict[str, Column]:
    absent = F.col("absent_fields")
    return {
        name: F.when(~F.array_contains(absent, name), F.col(quoted(name)))
        for name in columns
    }


@memoize
def _scrub_payload() -> Column:
    raw = F.col("raw_bytes")
    return F.when(
        has_payload_kind(TEXT), remove_invalid_utf8(raw).cast("binary")
    ).otherwise(raw)


@memoize
def _build_message_columns(fields: tuple[str, ...]) -> dict[str, Column]:
    value = F.when(
        has_payload_kind(RECORD), _record_to_json(fields).cast("binary")
    ).when(has_payload_kind(TEXT, BYTES), F.col("raw_bytes"))
    return {"msg_key": routing_key().cast("binary"), "msg_value": value}


def _record_to_json(fields: tuple[str, ...]) -> Column:
    members = {name: F.col(name) for name in fields}
    members["seller_rating"] = finite_or_null(members["seller_rating"])
    return to_json_object(members, absent=F.col("absent_fields"))


def _decode_raw_bytes() -> Column:
    return F.col("raw_bytes").cast("string")
