"""Topic profiling: payload fields and types, event-time lateness and load per routing key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.functions import json_text
from offermill.functions.aggregates import sum_or_zero
from offermill.functions.times import MINUTE, micros_between, period_start
from offermill.operators.ordering import SlicedOrdering, max_before
from offermill.operators.parsing import filter_timestamped_normal_offers
from offermill.schemas import OFFER_FIELDS
from offermill.workspace import materialize

DELAY_MINUTES = (0, 1, 2, 5, 15, 60, 120, 1440)

# Infer a value's JSON type from its first character (``mark``). See ``_count_payload_shapes``.
_JSON_TYPE_SQL = """
    CASE WHEN mark IS NULL THEN 'null'
         WHEN mark = ' ' THEN 'string'
         WHEN mark = '{' THEN 'object'
         WHEN mark = '[' THEN 'array'
         WHEN mark IN ('t', 'f') THEN 'boolean'
         ELSE 'number' END
"""

# Keep the last occurrence of each key. The filter runs only if the object has duplicate keys.
_DEDUPLICATE_KEYS_SQL = """
    if(size(array_distinct(names)) = size(names), members,
       filter(members, (member, place) ->
              NOT array_contains(slice(names, place + 2, size(names)), member.field_name)))
"""


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count payload objects by top-level key and JSON type.

    Declared fields that are missing from an object are counted under the type ``absent``.
    """
    shapes = _count_payload_shapes(messages)
    missing_names = F.array_except(F.lit(list(OFFER_FIELDS)), "names")
    absent_members = F.transform(
        missing_names,
        lambda name: F.struct(
            name.alias("field_name"), F.lit("absent").alias("json_type")
        ),
    )
    members = (
        shapes.selectExpr(
            "objects",
            """transform(keys, key -> replace(substring(key, 2), '" ', '"')) AS names""",
            f"transform(marks, mark -> {_JSON_TYPE_SQL}) AS types",
        )
        .withColumn(
            "members",
            F.arrays_zip(
                F.col("names").alias("field_name"), F.col("types").alias("json_type")
            ),
        )
        .select(
            "objects", F.inline(F.concat(F.expr(_DEDUPLICATE_KEYS_SQL), absent_members))
        )
    )
    is_declared = F.col("field_name").isin(*OFFER_FIELDS).alias("declared")
    return (
        members.groupBy("field_name", "json_type", is_declared)
        .agg(F.sum("objects").alias("messages"))
        .withColumn("share", F.col("messages") / shapes.agg(F.sum("objects")).scalar())
    )


def _count_payload_shapes(messages: DataFrame) -> DataFrame:
    """Count ``objects`` per shape, defined as the ``keys`` and the first character of each value.

    Parsed as a map of strings, ``"1"`` and ``1`` are indistinguishable. Inserting a space after
    every double quote does not affect JSON validity, and makes all strings, including keys, start
    with a space. Most payloads share a few shapes, so pre-aggregating leaves few rows to explode.
    """
    payload_text = F.col("msg_value").cast("string")
    spaced_json = F.replace(
        json_text.trim_json_whitespace(payload_text), F.lit('"'), F.lit('" ')
    )
    # A map cannot report parse errors, but an enclosing struct can. Finding the sentinel end key
    # last in the map confirms that the object was closed by the payload's own final brace.
    with_sentinel = F.when(
        json_text.is_empty_object(F.col("spaced")), f'{{"{json_text.END_KEY}":true}}'
    )
    with_sentinel = with_sentinel.otherwise(json_text.append_end_key(F.col("spaced")))
    parsed = json_text.parse_json_object(
        F.col("nested"), {"payload": "map<string, string>"}
    )
    keys = F.map_keys("parsed.payload")
    values = F.map_values("parsed.payload")
    member_count = F.size(keys) - 1
    return (
        messages.filter(F.is_valid_utf8(payload_text))
        .select(spaced_json.alias("spaced"))
        .select(
            F.concat(F.lit('{"payload":'), with_sentinel, F.lit("}")).alias("nested")
        )
        .select(F.explode(F.array(parsed)).alias("parsed"))
        .filter(
            json_text.is_cleanly_parsed(F.col("parsed"))
            & (F.get(keys, member_count) == json_text.END_KEY)
        )
        .groupBy(
            F.slice(keys, 1, member_count).alias("keys"),
            F.transform(
                F.slice(values, 1, member_count), lambda v: F.substring(v, 1, 1)
            ).alias("marks"),
        )
        .agg(F.count("*").alias("objects"))
    )


def profile_lateness(
    messages: DataFrame, delays: Sequence[int] = DELAY_MINUTES
) -> DataFrame:
    """Compute the count and revenue of normal offers that lag by more than each delay, in minutes.

    An offer's lag is the maximum event time among earlier arrivals minus its own event time.
    """
    arrival_order = ["broker_ts", "message_id"]
    offers = materialize(
        filter_timestamped_normal_offers(messages, ["price_rub"]).select(
            *arrival_order, "timestamp", "price_rub"
        )
    )
    offers = SlicedOrdering(messages, arrival_order).running(
        offers, newest=max_before(F.col("timestamp"))
    )
    lag_micros = micros_between("timestamp", "newest")

    def build_lateness_stats(delay_minutes: int) -> Column:
        is_late = lag_micros > delay_minutes * MINUTE
        return F.struct(
            F.lit(delay_minutes).alias("delay_minutes"),
            F.count_if(is_late).alias("late_offers"),
            (F.count_if(is_late) / F.greatest(F.count("*"), F.lit(1))).alias(
                "late_share"
            ),
            sum_or_zero(F.when(is_late, F.col("price_rub"))).alias("late_revenue"),
        )

    return offers.agg(
        F.array(*map(build_lateness_stats, delays)).alias("delays")
    ).select(F.inline("delays"))


def profile_routing_keys(messages: DataFrame) -> DataFrame:
    """Compute each key's message count, share, bytes and peak minute (the earliest on a tie)."""
    minute_totals = messages.groupBy(
        "msg_key", period_start("broker_ts", MINUTE).alias("minute")
    ).agg(
        F.count("*").alias("messages"),
        sum_or_zero(F.octet_length("msg_value")).alias("bytes"),
    )
    key_totals = minute_totals.groupBy("msg_key").agg(
        F.sum("messages").alias("messages"),
        F.sum("bytes").alias("value_bytes"),
        F.min(F.struct(-F.col("messages"), "minute", "messages")).alias("peak"),
    )
    return key_totals.select(
        "msg_key",
        "messages",
        (F.col("messages") / messages.agg(F.count("*")).scalar()).alias("share"),
        "value_bytes",
        F.col("peak.minute").alias("peak_minute"),
        F.col("peak.messages").alias("peak_messages"),
    )
