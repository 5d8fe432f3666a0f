"""Reconcile producer logs against the messages in the topic.

Datasets are compared with a union and per-key counts instead of a join. Each task pre-aggregates
its own rows, so a heavily duplicated ID causes neither join fan-out nor skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.faults.ground_truth import EMPTY_RECORD_ID, RAW_PAYLOAD_ID
from offermill.faults.profile import FaultProfile
from offermill.functions.aggregates import sum_or_zero
from offermill.functions.labels import GAP_INTERVAL, parse_record_counter
from offermill.functions.literals import create_literal_df
from offermill.operators.ordering import SlicedOrdering, max_before
from offermill.operators.parsing import filter_anomalous_offers, parse_offers
from offermill.workspace import materialize


def reconcile_deliveries(delivery_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Return record IDs whose received and acknowledged counts differ, and classify each mismatch."""
    sent_df = (
        delivery_log.select("counter", "record_id", "ok").distinct().drop("counter")
    )
    received_df = parse_offers(messages, ["record_id"]).select("record_id")
    acknowledged = F.col("acknowledged")
    failed = F.col("failed")
    received = F.col("received")
    finding = (
        F.when(received < acknowledged, "lost")
        .when(acknowledged + failed == 0, "unlogged")
        .when(received <= acknowledged + failed, "arrived_despite_error")
        .otherwise("redelivered")
    )
    return (
        sent_df.unionByName(received_df, allowMissingColumns=True)
        .filter(F.isnotnull("record_id"))
        .groupBy("record_id")
        .agg(
            F.count_if("ok").alias("acknowledged"),
            F.count_if(~F.col("ok")).alias("failed"),
            F.count_if(F.isnull("ok")).alias("received"),
        )
        .filter(received != acknowledged)
        .withColumn("finding", finding)
    )


def reconcile_faults(fault_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Count logged faults found in or missing from the topic, and unlogged anomalies, per fault type."""
    logged_df = (
        fault_log.select("counter", "fault_type", "record_id")
        .distinct()
        .selectExpr("fault_type", "record_id", "true AS in_log")
    )
    anomalies_df = filter_anomalous_offers(messages, ["record_id"]).selectExpr(
        "data_quality AS fault_type", "record_id", "false AS in_log"
    )
    record_counts_df = (
        logged_df.unionByName(anomalies_df)
        .groupBy("fault_type", "record_id")
        .agg(
            F.count_if("in_log").alias("entries"),
            F.count_if(~F.col("in_log")).alias("arrivals"),
        )
    )
    logged = F.col("entries")
    received = F.col("arrivals")
    has_id = ~F.col("record_id").isin(RAW_PAYLOAD_ID, EMPTY_RECORD_ID)
    traceable = F.when(has_id, logged).otherwise(0)
    return record_counts_df.groupBy("fault_type").agg(
        F.sum(logged).alias("logged"),
        F.sum(traceable).alias("traceable"),
        sum_or_zero(F.when(received > 0, traceable)).alias("found"),
        sum_or_zero(F.when(received == 0, traceable)).alias("lost"),
        F.sum(received).alias("anomalies"),
        sum_or_zero(F.when(traceable == 0, received)).alias("unlogged"),
    )


def compare_fault_rates(messages: DataFrame, profile: FaultProfile) -> DataFrame:
    """Compare each label's observed share of messages with the share expected from the profile."""
    observed_df = parse_offers(messages, ["data_quality"]).selectExpr(
        "data_quality", "1L AS messages"
    )
    expected_df = create_literal_df(
        messages.sparkSession,
        profile.label_shares().items(),
        {"data_quality": "string", "expected_share": "double"},
    )
    label_stats_df = (
        observed_df.unionByName(expected_df, allowMissingColumns=True)
        .groupBy("data_quality")
        .agg(
            *[sum_or_zero(name).alias(name) for name in ("messages", "expected_share")]
        )
    )
    total_count = messages.agg(F.count("*")).scalar()
    return label_stats_df.select(
        "data_quality",
        "messages",
        F.coalesce(F.try_divide("messages", total_count), F.lit(0.0)).alias(
            "observed_share"
        ),
        "expected_share",
    ).withColumn("ratio", F.try_divide("observed_share", "expected_share"))


def find_record_id_gaps(messages: DataFrame) -> DataFrame:
    """Return ranges of missing record counters, with the number of planned gaps in each range."""
    counters_df = parse_offers(messages, ["record_id"]).select(
        parse_record_counter(F.col("record_id")).alias("n")
    )
    ranges_df = materialize(_stretches(counters_df))
    with_previous_df = SlicedOrdering(ranges_df, ["first"]).running(
        ranges_df, previous=max_before(F.col("last"))
    )
    return with_previous_df.filter("first > previous + 1").selectExpr(
        "previous + 1 AS first_missing",
        "first - 1 AS last_missing",
        "first - previous - 1 AS missing",
        f"(first - 1) div {GAP_INTERVAL} - previous div {GAP_INTERVAL} AS planned",
    )


def _stretches(numbers_df: DataFrame) -> DataFrame:
    """Collapse the values of ``n`` into ranges of consecutive integers, ``first`` to ``last``.

    Values are shuffled as 64-bit bitmaps, one per row. A range starts at a set bit whose lower
    neighbour is unset, and ends at a set bit whose upper neighbour is unset.
    """
    bitmaps_df = (
        numbers_df.groupBy(F.expr("n - n % 64").alias("base"))
        .agg(F.expr("bit_or(shiftleft(1L, int(n % 64)))").alias("bits"))
        .selectExpr(
            "base",
            "bits & ~shiftleft(bits, 1) AS firsts",
            "bits & ~shiftrightunsigned(bits, 1) AS lasts",
        )
    )

    def get_bit_positions(mask_col: str) -> Column:
        return F.expr(
            f"filter(sequence(0, 63), place -> getbit({mask_col}, place) = 1)"
        )

    bounds = F.arrays_zip(
        get_bit_positions("firsts").alias("low"),
        get_bit_positions("lasts").alias("high"),
    )
    return bitmaps_df.select("base", F.inline(bounds)).selectExpr(
        "base + low AS first", "base + high AS last"
    )
