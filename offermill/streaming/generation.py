"""Streaming producer that continuously publishes test offers with injected faults to a topic."""

import json
import logging
from collections import deque
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offermill.faults.injection import is_duplicate, is_original
from offermill.folders import Folder, OwnFolder
from offermill.functions.literals import create_literal_df
from offermill.operators.ordering import SlicedOrdering
from offermill.producer import Generator, LogPaths, RunTotals, publish_schedule
from offermill.session import use_default_settings
from offermill.sources.topics import Topic
from offermill.streaming.runner import BatchContext, start

log = logging.getLogger(__name__)

# A restart replays the last micro-batch, which needs the previous batch's carryover state.
_RETAINED_CARRYOVERS = 2
_COUNTERS_PER_BUCKET = 2**16
# Slices and sampled products are evenly distributed by design, so AQE brings no benefit.
_DISABLE_AQE_SETTINGS = {"spark.sql.adaptive.enabled": "false"}


class SlotPublisher:
    """Publishes micro-batches of slots. Counters must increase from one batch to the next.

    A duplicate may copy an offer from an earlier batch, so each batch checkpoints its last normal
    slot along with the run's ``totals``. The next batch reschedules that slot without sending it.
    This makes messages and totals independent of batch boundaries and restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        generator: Generator,
        topic: Topic,
        checkpoint: str,
        logs: LogPaths = LogPaths(),
    ):
        self._generator = replace(generator, market=generator.market.stored())
        self._topic, self._logs = topic, logs
        self._carries = Folder(spark, checkpoint) / "carries"
        self._own_carries: deque[OwnFolder] = deque()
        saved_batches = self._carries.names()
        self.totals = (
            self._load(int(saved_batches[-1]))[1] if saved_batches else RunTotals()
        )

    def __call__(self, slots: DataFrame, batch: BatchContext) -> None:
        source_slot, totals = (
            self._load(batch.number - 1) if batch.number else (None, RunTotals())
        )
        batch_slots = slots.select("counter", "clock", F.lit(True).alias("is_new"))
        if source_slot is not None:
            carryover_df = create_literal_df(
                slots.sparkSession, [source_slot], {"counter": "long", "at": "long"}
            )
            batch_slots = batch_slots.union(
                carryover_df.select("counter", F.timestamp_micros("at"), F.lit(False))
            )
        with use_default_settings(slots.sparkSession, _DISABLE_AQE_SETTINGS):
            buckets = self._summarize(batch_slots)
            ordering = SlicedOrdering(
                batch_slots, ["counter"], cuts=_cuts(buckets, slots.sparkSession)
            )
            schedule = self._generator.schedule(batch_slots, ordering).filter("is_new")
            batch_totals = publish_schedule(
                schedule, self._generator, self._topic, self._logs, batch.commit_id
            )
        self.totals = totals + batch_totals
        self._save(batch.number, _find_next_duplicate_source(buckets))
        log.info("so far: %s", self.totals)

    def _summarize(self, slots: DataFrame) -> list[Row]:
        """Return the first counter, last normal slot and first duplicate of each counter bucket."""
        slots_with_faults = self._generator.draw_faults(slots)
        slot = F.struct("counter", F.unix_micros("clock"))
        buckets = slots_with_faults.groupBy(
            F.expr(f"counter div {_COUNTERS_PER_BUCKET}")
        ).agg(
            F.min("counter").alias("first"),
            F.max(F.when(is_original(), slot)).alias("last_normal"),
            F.min(F.when(is_duplicate(), slot)).alias("first_copy"),
        )
        return sorted(buckets.collect())

    def _load(self, batch_id: int) -> tuple[list | None, RunTotals]:
        state = json.loads(self._carries.read_text(f"{batch_id:012d}"))
        return state["source"], RunTotals(**state["totals"])

    def _save(self, batch_id: int, source_slot: Row | None) -> None:
        state_json = json.dumps({"source": source_slot, "totals": asdict(self.totals)})
        if commit := self._carries.publish_text(f"{batch_id:012d}", state_json):
            self._own_carries.append(commit)
        if len(self._own_carries) > _RETAINED_CARRYOVERS:
            self._own_carries.popleft().remove()


def start_generator_stream(
    slots: DataFrame,
    generator: Generator,
    topic: Topic,
    checkpoint: str,
    logs: LogPaths = LogPaths(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that publishes a record for every slot in the stream, except for gaps."""
    publisher = SlotPublisher(slots.sparkSession, generator, topic, checkpoint, logs)
    return start(slots, publisher, checkpoint, trigger_interval)


def _cuts(buckets: list[Row], spark: SparkSession) -> list[tuple]:
    """Return counters that split the buckets into even slices, at most one per partition."""
    step = len(buckets) // int(spark.conf.get("spark.sql.shuffle.partitions")) + 1
    return [(bucket.first,) for bucket in buckets[step::step]]


def _find_next_duplicate_source(buckets: list[Row]) -> Row | None:
    """Return the last normal slot, or else the first duplicate, which is then treated as normal."""
    normal_slots = [bucket.last_normal for bucket in reversed(buckets)]
    return next(
        filter(None, normal_slots + [bucket.first_copy for bucket in buckets]), None
    )
