"""Streaming transformations over raw messages. Each parses only the fields it needs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.functions.labels import is_normal
from offermill.functions.text import remove_suffix
from offermill.functions.times import MINUTE, periods_since_epoch, seconds_between
from offermill.operators import sales
from offermill.operators.parsing import (
    filter_anomalous_offers,
    filter_duplicate_offers,
    filter_normal_offers,
    parse_offers,
    filter_timestamped_normal_offers,
)
from offermill.schemas import DUPLICATE_SUFFIX, OFFER_FIELDS

# Watermark delays: how long minute and hour windows stay open for out-of-order offers.
MINUTE_DELAY, HOUR_DELAY = "5 minutes", "2 hours"

LISTING_KEY = ("product_id", "marketplace")

_STREAM_TIME_COLUMN = "stream_time"


def minute_stats(
    messages: DataFrame,
    by: Sequence[str] = ("category", "marketplace"),
    delay: str = MINUTE_DELAY,
) -> DataFrame:
    """Aggregate sales per minute. Each window is emitted once on close, then evicted from state."""
    offers = _parse_offers_with_watermark(messages, [*by, "price_rub"], delay)
    return sales.minute_stats(offers, "timestamp", by, watermarked=_STREAM_TIME_COLUMN)


def hourly_trends(messages: DataFrame, delay: str = HOUR_DELAY) -> DataFrame:
    """Aggregate hourly trends by category. Each window is emitted once on close, then evicted."""
    offers = _parse_offers_with_watermark(
        messages, ["category", "price_rub", "session_id"], delay
    )
    return sales.hourly_trends(
        offers, "timestamp", sales.SESSION_COUNT_RSD, watermarked=_STREAM_TIME_COLUMN
    )


def anomalies(messages: DataFrame) -> DataFrame:
    """Return offers labelled as faulty. With no watermark, late and future-dated ones are kept."""
    offers = filter_anomalous_offers(
        messages, ["timestamp", "product_name", "price_rub", "category"]
    )
    return sales.select_anomalies(offers, "timestamp")


def deduplicate_offers(messages: DataFrame, memory: str = HOUR_DELAY) -> DataFrame:
    """Deduplicate normal offers, emitting each when first seen. Requires ``update`` output mode.

    ``dropDuplicates`` would shuffle every copy of an offer to one task, whereas an aggregation
    combines copies map-side. The current timestamp is constant within a micro-batch, so an offer
    is new if its minimum and maximum ``seen_at`` are equal. ``memory`` is the watermark delay.
    """
    return (
        _parse_offers_with_watermark(messages, OFFER_FIELDS, memory)
        .withColumn("seen_at", F.current_timestamp())
        .groupBy(_STREAM_TIME_COLUMN, *OFFER_FIELDS)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
        .select(*OFFER_FIELDS)
    )


def anomaly_rate_alerts(
    messages: DataFrame, max_bad_percent: int = 30, min_messages: int = 20
) -> DataFrame:
    """Return five-minute windows (one-minute slide) whose anomaly rate exceeds the threshold.

    Windows use arrival time because the event time of a bad message cannot be trusted.
    """
    return (
        parse_offers(messages, ["data_quality"])
        .withWatermark("broker_ts", MINUTE_DELAY)
        .groupBy(F.window("broker_ts", "5 minutes", "1 minute"))
        .agg(
            F.count("*").alias("messages"),
            (F.count("*") - F.count_if(is_normal())).alias("bad_messages"),
        )
        .filter(
            f"messages >= {min_messages} AND bad_messages * 100 > messages * {max_bad_percent}"
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "messages",
            "bad_messages",
            "bad_messages / messages AS bad_share",
        )
    )


def join_duplicates_to_originals(
    messages: DataFrame, max_minutes: int = 5, lanes: int = 8
) -> DataFrame:
    """Join each duplicate to the deliveries of its original that arrived within ``max_minutes``.

    The join key is the record ID, an arrival time bucket and a salt (``lane``), which spreads a
    frequently redelivered original across tasks to avoid skew. Duplicates are rare, so each is
    replicated for every salt value and for both time buckets that its join range can overlap.
    Watermarks evict rows that are too old to match. ``lanes`` is the number of salt values and
    must not change for the lifetime of the query's checkpoint.
    """
    max_lag_micros = max_minutes * MINUTE
    period_micros = 2 * max_lag_micros
    originals = filter_normal_offers(messages, ["record_id"]).select(
        F.col("message_id").alias("original_message_id"),
        "record_id",
        F.col("broker_ts").alias("original_at"),
        periods_since_epoch("broker_ts", period_micros).alias("period"),
        F.pmod(F.xxhash64("message_id"), lanes).alias("lane"),
    )
    first_period = periods_since_epoch(
        F.timestamp_micros(F.unix_micros("broker_ts") - max_lag_micros), period_micros
    )
    duplicates = (
        filter_duplicate_offers(messages, ["record_id"])
        .filter(F.col("record_id").endswith(DUPLICATE_SUFFIX))
        .withColumn("wanted_id", remove_suffix(F.col("record_id"), DUPLICATE_SUFFIX))
        .withColumn("wanted_period", F.explode(F.array(first_period, first_period + 1)))
        .selectExpr(
            "message_id AS copy_message_id",
            "broker_ts AS copy_at",
            "wanted_id",
            "wanted_period",
            f"explode(sequence(0L, {lanes - 1}L)) AS wanted_lane",
        )
    )
    interval = f"INTERVAL {max_minutes} MINUTES"
    join_condition = F.expr(
        "wanted_id = record_id AND wanted_period = period AND wanted_lane = lane"
        f" AND copy_at >= original_at - {interval} AND copy_at <= original_at + {interval}"
    )
    pairs = duplicates.withWatermark("copy_at", MINUTE_DELAY).join(
        originals.withWatermark("original_at", MINUTE_DELAY), join_condition
    )
    lag = seconds_between("original_at", "copy_at").alias("lag_seconds")
    return pairs.select("copy_message_id", "original_message_id", "record_id", lag)


def extract_listings(messages: DataFrame) -> DataFrame:
    """Extract price, stock and rating from each normal offer, keyed by product and marketplace."""
    value_cols = ["price_rub", "stock", "seller_rating"]
    offers = filter_timestamped_normal_offers(
        messages, [*LISTING_KEY, *value_cols]
    ).dropna(subset=LISTING_KEY)
    return offers.select(*LISTING_KEY, "message_id", "timestamp", *value_cols)


def get_latest_listings(rows: DataFrame) -> DataFrame:
    """Return the latest listing per key by timestamp, breaking ties by message ID.

    Input order and duplicate rows do not affect the result.
    """
    value_cols = [name for name in rows.columns if name not in LISTING_KEY]
    latest = F.max_by(F.struct(*value_cols), F.struct("timestamp", "message_id"))
    return (
        rows.groupBy(*LISTING_KEY)
        .agg(latest.alias("newest"))
        .select(*LISTING_KEY, "newest.*")
    )


def stream_time() -> Column:
    """Return the event time used for watermarking, clamped to just after the Unix epoch.

    The watermark starts at the epoch, so without clamping, an offer from a reset clock would count
    as late before any data had arrived.
    """
    return F.greatest("timestamp", F.timestamp_seconds(F.lit(1)))


def _parse_offers_with_watermark(
    messages: DataFrame, fields: Iterable[str], delay: str
) -> DataFrame:
    """Parse normal offers that have a timestamp and apply an event-time watermark.

    The watermark is applied after the label filter. Otherwise, a single faulty offer dated ten
    years ahead would make all subsequent offers late.
    """
    offers = filter_timestamped_normal_offers(messages, fields).withColumn(
        _STREAM_TIME_COLUMN, stream_time()
    )
    return offers.withWatermark(_STREAM_TIME_COLUMN, delay)
