"""Parse raw messages into typed offers and route them by data quality label."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.functions.json_text import (
    is_cleanly_parsed,
    is_json_object,
    parse_json_object,
)
from offermill.functions.labels import is_anomalous, is_normal
from offermill.functions.times import parse_iso_timestamp
from offermill.schemas import OFFER_FIELDS

ROUTES = ("normal", "anomalous", "rejected")


def parse_json(df: DataFrame, payload_col: str, fields: Mapping[str, str]) -> DataFrame:
    """Add the typed top-level ``fields`` of a JSON column, and ``defect``. Never fails on bad data.

    ``defect`` is null for a well-formed UTF-8 JSON object. Otherwise it is ``no_value``,
    ``not_utf8`` or ``not_json_object``, and every field is null. A type mismatch nulls only the
    affected field.
    """
    text = F.col(payload_col).cast("string")
    # Read timestamps as strings: Spark's parser accepts numbers and bare dates, and falls back to
    # the session time zone.
    raw_schema = {
        name: "string" if dtype == "timestamp" else dtype
        for name, dtype in fields.items()
    }
    parsed = F.col("_parsed")
    # The parser flags both malformed JSON and type mismatches; only flagged rows are parsed twice.
    defect = (
        F.when(text.isNull() | (text == ""), "no_value")
        .when(~F.is_valid_utf8(text), "not_utf8")
        .when(is_cleanly_parsed(parsed), None)
        .when(~is_json_object(text), "not_json_object")
    )

    def extract_field(name: str, dtype: str) -> Column:
        typed_value = (
            parse_iso_timestamp(parsed[name]) if dtype == "timestamp" else parsed[name]
        )
        return F.when(F.isnull("_defect"), typed_value).alias(name)

    field_cols = [extract_field(name, dtype) for name, dtype in fields.items()]
    # ``inline`` blocks predicate pushdown, which would make each filter parse the JSON again.
    return (
        df.withColumn("_parsed", parse_json_object(text, raw_schema))
        .withColumn("_defect", defect)
        .select(
            "*",
            F.inline(F.array(F.struct(F.col("_defect").alias("defect"), *field_cols))),
        )
        .drop("_parsed", "_defect")
    )


def parse_offers(
    messages: DataFrame, fields: Iterable[str] = OFFER_FIELDS
) -> DataFrame:
    """Parse offer fields from ``msg_value``. Request only the fields needed; the rest are skipped.

    Input that is already parsed is returned unchanged, so a topic can be parsed once into a table
    and passed to any operator built on this function.
    """
    if _is_parsed(messages):
        return messages
    return parse_json(
        messages, "msg_value", {name: OFFER_FIELDS[name] for name in fields}
    )


def filter_normal_offers(
    messages: DataFrame, fields: Iterable[str] = OFFER_FIELDS
) -> DataFrame:
    """Return parsed messages labelled ``normal``. The label is trusted; values are not validated."""
    return parse_offers(messages, [*fields, "data_quality"]).filter(is_normal())


def filter_timestamped_normal_offers(
    messages: DataFrame, fields: Iterable[str] = OFFER_FIELDS
) -> DataFrame:
    """Return normal offers with an event time, which are the ones included in sales metrics."""
    return filter_normal_offers(messages, [*fields, "timestamp"]).filter(
        "timestamp IS NOT NULL"
    )


def filter_anomalous_offers(
    messages: DataFrame, fields: Iterable[str] = OFFER_FIELDS
) -> DataFrame:
    """Return parsed messages with any label other than ``normal``."""
    candidates_df = _prefilter_by_pattern(messages, '"data_quality"(?!: ?"normal")')
    return parse_offers(candidates_df, [*fields, "data_quality"]).filter(is_anomalous())


def filter_duplicate_offers(
    messages: DataFrame, fields: Iterable[str] = OFFER_FIELDS
) -> DataFrame:
    """Return parsed messages labelled ``duplicate``."""
    candidates_df = _prefilter_by_pattern(messages, '"duplicate"')
    return parse_offers(candidates_df, [*fields, "data_quality"]).filter(
        "data_quality = 'duplicate'"
    )


def route_offers(parsed_df: DataFrame) -> DataFrame:
    """Add ``route`` (``normal``, ``anomalous`` or ``rejected``) and, for rejects, ``reason``."""
    route = (
        F.when(is_normal(), "normal")
        .when(is_anomalous(), "anomalous")
        .otherwise("rejected")
    )
    reason = F.coalesce("defect", F.when(F.col("data_quality").isNull(), "no_label"))
    return parsed_df.withColumns({"route": route, "reason": reason})


def _is_parsed(messages: DataFrame) -> bool:
    return "defect" in messages.columns


def _prefilter_by_pattern(messages: DataFrame, pattern: str) -> DataFrame:
    """Filter messages with a regex on the raw payload, which is much cheaper than parsing.

    To avoid false negatives, also keep messages in which a Unicode escape could encode an ASCII
    letter that the pattern would otherwise match.
    """
    if _is_parsed(messages):
        return messages
    text = F.col("msg_value").cast("string")
    return messages.filter(text.rlike(pattern) | text.contains("\\u00"))
