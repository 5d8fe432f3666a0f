"""A landing table written by one stream and read by several downstream queries."""

from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from offermill.folders import Folder, OwnFolder
from offermill.streaming.runner import BatchContext

_BATCH_COLUMN = "landed_batch"


class LandingTable:
    """Stores each micro-batch in its own folder until every downstream query has committed it.

    The table retains only the batches that the slowest query in ``followers`` has yet to read,
    plus any that an earlier run wrote but had not cleaned up when it stopped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._own_commits: deque[tuple[int, OwnFolder]] = deque()
        self.followers: list[StreamingQuery] = []

    def append(self, df: DataFrame, batch: BatchContext) -> None:
        batch_df = df.withColumn(_BATCH_COLUMN, F.lit(batch.number).cast("long"))
        if commit := self._folder.publish(batch.commit_id, batch_df.write.parquet):
            self._own_commits.append((batch.number, commit))
        self.remove_passed()

    def remove_passed(self) -> None:
        min_committed_batch = min(
            map(_get_last_committed_batch, self.followers), default=-1
        )
        while self._own_commits and self._own_commits[0][0] <= min_committed_batch:
            self._own_commits.popleft()[1].remove()

    def stream(self, schema: StructType) -> DataFrame:
        """Read the table as a stream. Any query that consumes it must be added to ``followers``."""
        landing_schema = StructType([*schema, StructField(_BATCH_COLUMN, LongType())])
        # With a glob path, commits can be deleted during file listing without failing the stream.
        commit_glob = (self._folder / "[0-9]*").path
        stream_df = self._folder.spark.readStream.schema(landing_schema).parquet(
            commit_glob
        )
        return stream_df.observe(_BATCH_COLUMN, F.max(_BATCH_COLUMN)).drop(
            _BATCH_COLUMN
        )


def _get_last_committed_batch(follower: StreamingQuery) -> int:
    """Return the latest landing batch ID that ``follower`` is known to have committed, or -1."""
    metrics = (
        progress.observedMetrics.get(_BATCH_COLUMN)
        for progress in follower.recentProgress
    )
    return max((row[0] for row in metrics if row and row[0] is not None), default=-1)
