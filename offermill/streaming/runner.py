"""Helpers for starting, monitoring and reporting on streaming queries."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from offermill.folders import Folder
from offermill.session import use_default_settings
from offermill.sinks.appends import AppendTable
from offermill.sources.replay import StreamReplay
from offermill.workspace import is_local

log = logging.getLogger(__name__)

IMMEDIATE_TRIGGER = "0 seconds"

# Use RocksDB so that state that grows with traffic is kept on disk rather than on the heap.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted file system, the default checkpoint file manager spawns several processes per rename.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class BatchContext:
    """Identifies the micro-batch being written and the query it belongs to."""

    number: int
    query_id: str

    @property
    def commit_id(self) -> str:
        """An ID that is stable when a restart replays the batch, but unique to each checkpoint."""
        return f"{self.number:012d}-{self.query_id}"


@dataclass(frozen=True)
class BatchReport:
    """Micro-batch progress metrics for logging. See ``lateness`` for counts of late offers.

    Spark counts ``late_groups`` after each task's partial aggregation, and does not track
    ``state_rows`` for a query with large state.
    """

    batch: int
    input_rows: int
    watermark: str | None
    late_groups: int
    state_rows: int


BatchWriter = Callable[[DataFrame, BatchContext], object]


def make_append_writer(table: AppendTable) -> BatchWriter:
    return lambda batch_df, batch: table.append(batch_df, batch.commit_id)


def start(
    stream_df: DataFrame,
    batch_writer: BatchWriter,
    checkpoint: str,
    every: str | None = None,
    mode: str = "append",
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_writer``, resuming from ``checkpoint``.

    ``every`` is the trigger interval. Without one, the query processes the data available at
    startup and then stops. ``batch_writer`` must be idempotent, since a batch may be replayed.
    """
    spark = stream_df.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_writer(
            batch_df,
            BatchContext(
                batch_id, spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            ),
        )

    writer = (
        stream_df.writeStream.queryName(checkpoint)
        .foreachBatch(write_batch)
        .outputMode(mode)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with use_default_settings(
        spark, _build_query_settings(spark, checkpoint, large_state)
    ):
        return writer.option("checkpointLocation", checkpoint).start()


@contextmanager
def stop_on_exit(queries: Sequence[StreamingQuery]) -> Iterator[None]:
    """Stop the queries when the context exits, even on error."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. On the first failure, stop them all and raise it."""
    last_logged_batch = {query.id: -1 for query in queries}
    with stop_on_exit(queries):
        while True:
            active_queries = [query for query in queries if query.isActive]
            for query in queries:
                last_logged_batch[query.id] = _log_progress(
                    query, after=last_logged_batch[query.id]
                )
                if failure := query.exception():
                    raise failure
            if not active_queries:
                return
            active_queries[0].awaitTermination(timeout=1)


def process_available_and_stop(*queries: StreamingQuery) -> None:
    """Wait for interval-triggered queries to process all available data, then stop them."""
    with stop_on_exit(queries):
        for query in queries:
            query.processAllAvailable()
            _log_progress(query, after=-1)


def drain_to_table(
    stream_df: DataFrame, path: str, mode: str = "append", large_state: bool = False
) -> DataFrame:
    """Process all available input, append the output to a table and return that table.

    The table and checkpoint are stored under ``path``; later calls resume from that checkpoint.
    """
    table = AppendTable(stream_df.sparkSession, f"{path}/table", stream_df.schema)
    checkpoint = f"{path}/checkpoint"
    await_all(
        start(
            stream_df,
            make_append_writer(table),
            checkpoint,
            mode=mode,
            large_state=large_state,
        )
    )
    return table.read()


def run_replay(
    replay: StreamReplay,
    stream_df: DataFrame,
    batch_writer: BatchWriter,
    checkpoint: str,
) -> None:
    """Run a query over a replay with exactly one micro-batch per block.

    The next block is released before the current micro-batch completes, so Spark never idles
    between blocks and runs its no-data batch to close windows only after the last one.
    """

    def write_and_release(batch_df: DataFrame, batch: BatchContext) -> None:
        batch_writer(batch_df, batch)
        replay.release(batch.number + 2)

    replay.release(1)
    process_available_and_stop(
        start(stream_df, write_and_release, checkpoint, every=IMMEDIATE_TRIGGER)
    )


def pin_checkpoint_value(
    spark: SparkSession, checkpoint: str, name: str, value: int
) -> int:
    """Return a checkpointed setting that query state depends on, saving ``value`` on first use."""
    settings = Folder(spark, checkpoint) / "settings"
    settings.publish_text(name, str(value))
    return int(settings.read_text(name))


def get_batch_reports(query: StreamingQuery) -> list[BatchReport]:
    """Return a report for each micro-batch in Spark's recent progress (the last 100 by default)."""
    return [
        BatchReport(
            batch=progress.batchId,
            input_rows=progress.numInputRows,
            watermark=progress.eventTime.get("watermark"),
            late_groups=sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            ),
            state_rows=sum(state.numRowsTotal for state in progress.stateOperators),
        )
        for progress in query.recentProgress
        if "addBatch" in progress.durationMs
    ]


def _build_query_settings(
    spark: SparkSession, checkpoint: str, large_state: bool
) -> dict[str, str]:
    settings = dict(_LARGE_STATE_SETTINGS) if large_state else {}
    if Folder(spark, checkpoint).qualified().path.startswith("file:"):
        settings |= _MOUNTED_CHECKPOINT_SETTINGS
    if is_local(spark):
        # State partitions are never coalesced, and each of the default 200 writes files per batch.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


def _log_progress(query: StreamingQuery, after: int) -> int:
    """Log completed micro-batches with IDs above ``after`` and return the last logged batch ID."""
    if not log.isEnabledFor(logging.INFO):
        return after
    progress = query.lastProgress
    if progress is None:
        return after
    # An idle query reports the ID of its next micro-batch.
    last_completed = (
        progress.batchId if "addBatch" in progress.durationMs else progress.batchId - 1
    )
    if last_completed > after:
        for report in get_batch_reports(query):
            if after < report.batch <= last_completed:
                log.info("%s: %s", query.name, report)
    return max(after, last_completed)
