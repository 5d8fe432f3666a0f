"""A persistent report of watermark progress and late rows for each micro-batch.

Spark's built-in progress is not enough: it retains only the last 100 batches, is lost on restart,
and counts late rows after each task has partially aggregated them.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.folders import Folder
from offermill.functions.labels import is_normal
from offermill.functions.times import MINUTE
from offermill.streaming.transforms import stream_time

_BATCH_METRICS_SCHEMA = (
    "batch long, input_rows long, watermark long, late_drops long, newest long"
)


@dataclass(frozen=True)
class _BatchMetrics:
    """Per-batch metrics. Times are in microseconds; ``newest`` is the maximum event time so far."""

    batch: int = -1
    input_rows: int = 0
    watermark: int | None = None
    late_drops: int = 0
    newest: int | None = None


class LatenessReport:
    """Writes one JSON metrics file at the end of each micro-batch of a per-minute aggregation."""

    def __init__(self, spark: SparkSession, path: str, delay_minutes: int):
        self._folder = Folder(spark, path)
        self._delay = delay_minutes * MINUTE
        self._folder.create()

    def add(self, batch_id: int, parsed_df: DataFrame) -> None:
        """Record a batch's metrics from its parsed messages. This is idempotent.

        An offer is late if the previous batch's watermark had already closed its minute window.
        """
        previous = _BatchMetrics(
            **json.loads(
                self._folder.read_text(_name(batch_id - 1)) if batch_id else "{}"
            )
        )
        event_time = F.when(
            is_normal() & F.isnotnull("timestamp"), F.unix_micros(stream_time())
        )
        is_late = event_time - event_time % MINUTE + MINUTE <= F.lit(previous.watermark)
        running_max = F.greatest(F.max(event_time), F.lit(previous.newest))
        row_count, late_count, max_event_time = parsed_df.agg(
            F.count("*"), F.count_if(is_late), running_max
        ).first()
        watermark = None if previous.newest is None else previous.newest - self._delay
        metrics = _BatchMetrics(
            batch_id, row_count, watermark, late_count, max_event_time
        )
        self._folder.publish_text(_name(batch_id), json.dumps(asdict(metrics)))

    def read(self) -> DataFrame:
        """Return ``input_rows``, ``watermark`` (if any) and ``late_drops`` for each batch."""
        metrics_df = self._folder.spark.read.schema(_BATCH_METRICS_SCHEMA).json(
            self._folder.path
        )
        return metrics_df.withColumn("watermark", F.timestamp_micros("watermark")).drop(
            "newest"
        )


def _name(batch_id: int) -> str:
    return f"{batch_id:012d}.json"
