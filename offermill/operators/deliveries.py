"""Delivery metrics for producer runs, from the send log. Duplicate entries are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.functions.times import (
    SECOND,
    micros_between,
    periods_since_epoch,
    seconds_between,
)
from offermill.operators.ordering import (
    SlicedOrdering,
    count_before,
    first_before,
    last_before,
    max_before,
)
from offermill.workspace import materialize


def compute_delivery_stats(log: DataFrame) -> DataFrame:
    """Compute sent and failed record counts, duration and throughput per run.

    ``per_minute`` is not extrapolated: runs shorter than a minute are treated as one minute long.
    """
    runs = (
        _deduplicate_entries(log)
        .groupBy("run_id")
        .agg(
            F.count_if("ok").alias("sent"),
            F.count_if(~F.col("ok")).alias("failed"),
            F.min("sent_at").alias("started_at"),
            F.max("sent_at").alias("ended_at"),
        )
    )
    elapsed = seconds_between("started_at", "ended_at")
    return runs.withColumns(
        {
            "elapsed_seconds": elapsed,
            "per_second": _rate("sent", elapsed),
            "per_minute": F.col("sent") / F.greatest(elapsed / 60, F.lit(1.0)),
        }
    )


def compute_running_throughput(log: DataFrame, every: int = 100) -> DataFrame:
    """Return each run's cumulative count and throughput at every ``every``-th delivered record."""
    progress = SlicedOrdering(log, ["sent_at", "counter"], within=["run_id"]).running(
        _deduplicate_entries(log),
        sent_before=count_before(F.col("ok")),
        started_at=first_before(F.col("sent_at")),
    )
    per_second = _rate("total_sent", seconds_between("started_at", "sent_at"))
    return (
        progress.withColumn("total_sent", F.col("sent_before") + 1)
        .filter(F.col("ok") & (F.col("total_sent") % every == 0))
        .select(
            "run_id", "total_sent", "counter", "sent_at", per_second.alias("per_second")
        )
    )


def with_running_totals(log: DataFrame, ordering: SlicedOrdering) -> DataFrame:
    """Add running sent and failed counts, elapsed time and throughput, including the current row.

    The log must already be deduplicated.
    """
    ok = F.col("ok")
    sent_micros = F.unix_micros("sent_at")
    running = ordering.running(
        log,
        sent=count_before(ok),
        failed=count_before(~ok),
        latest=max_before(sent_micros),
        minus_earliest=max_before(-sent_micros),
    )
    elapsed = (
        F.greatest("latest", sent_micros) + F.greatest("minus_earliest", -sent_micros)
    ) / SECOND
    totals = running.select(
        *log.columns,
        (F.col("sent") + ok.cast("long")).alias("total_sent"),
        (F.col("failed") + (~ok).cast("long")).alias("total_failed"),
        elapsed.alias("elapsed_seconds"),
    )
    return totals.withColumn(
        "per_second", _rate("total_sent", F.col("elapsed_seconds"))
    )


def detect_outages(log: DataFrame, min_seconds: float = 2) -> DataFrame:
    """Find gaps between a run's delivered records and count the failed sends strictly inside them.

    A gap of at least ``min_seconds`` cannot fit inside a time bucket of that length. Deliveries are
    therefore pre-aggregated to one row per bucket, so only buckets and failures need sorting.
    """
    min_gap_micros = round(min_seconds * SECOND)
    delivery_buckets = (
        log.filter("ok")
        .groupBy("run_id", periods_since_epoch("sent_at", min_gap_micros))
        .agg(
            F.min("sent_at").alias("at"),
            F.max(F.struct("sent_at", "counter")).alias("last_send"),
        )
        .selectExpr("run_id", "at", "last_send", "0L AS failed")
    )
    failures = (
        log.filter("NOT ok")
        .groupBy("run_id", F.col("sent_at").alias("at"))
        .agg(F.count_distinct("counter").alias("failed"))
    )
    events = materialize(
        delivery_buckets.unionByName(failures, allowMissingColumns=True)
    )
    events = SlicedOrdering(events, ["at", "failed"], within=["run_id"]).running(
        events, before=last_before(F.col("last_send"))
    )
    return (
        events.selectExpr(
            "*", "before.counter AS last_counter", "before.sent_at AS paused_at"
        )
        .filter("at > paused_at")
        .groupBy("run_id", "last_counter", "paused_at")
        .agg(
            F.max(F.when(F.isnotnull("last_send"), F.col("at"))).alias("resumed_at"),
            F.sum("failed").alias("failed_sends"),
        )
        .filter(micros_between("paused_at", "resumed_at") >= min_gap_micros)
        .withColumn("pause_seconds", seconds_between("paused_at", "resumed_at"))
        .select(
            "run_id",
            "last_counter",
            "paused_at",
            "resumed_at",
            "pause_seconds",
            "failed_sends",
        )
    )


def _deduplicate_entries(log: DataFrame) -> DataFrame:
    return log.select("run_id", "counter", "sent_at", "ok").distinct()


def _rate(count_col: str, seconds: Column) -> Column:
    return F.coalesce(F.try_divide(count_col, seconds), F.lit(0.0))
