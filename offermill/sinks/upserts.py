"""A copy-on-write Parquet table whose upserts rewrite only the affected partitions."""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from offermill.folders import Folder, OwnFolder
from offermill.workspace import cached

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]

_PARTITION_COLUMN = "part"


class UpsertTable:
    """A table stored as ``<path>/<version>/part=<n>/``; reads use each partition's latest version.

    ``partition`` is an integer expression derived from the key, such as a day or a hash bucket.
    Versions are committed atomically, so an interrupted job leaves the table unchanged. Concurrent
    writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition: Column
    ):
        self._folder = Folder(spark, path)
        self._schema = schema
        self._partition = partition
        self._own_versions: dict[str, OwnFolder] = {}

    def initialize(self, df: DataFrame) -> None:
        """Write ``df`` as the first version, unless the table already has one."""
        if not self._folder.names():
            self._commit(df)

    def upsert(self, changes_df: DataFrame, merge_fn: MergeFn) -> None:
        """Replace the affected partitions with ``merge_fn(existing_df, changes_df)``."""
        with cached(changes_df):
            partition_values = changes_df.select(self._partition).distinct().collect()
            affected = {f"{_PARTITION_COLUMN}={value}" for (value,) in partition_values}
            if not affected:
                return
            history = {
                part: versions
                for part, versions in self._history().items()
                if part in affected
            }
            self._commit(merge_fn(self._load(history), changes_df))
        self._drop_superseded(history)

    def read(self) -> DataFrame:
        return self._load(self._history())

    def _history(self) -> dict[str, list[str]]:
        """Return the versions of each partition, oldest first."""
        history = defaultdict(list)
        for version in self._folder.names():
            for part in (self._folder / version).names():
                history[part].append(version)
        return history

    def _load(self, history: dict[str, list[str]]) -> DataFrame:
        paths = [
            (self._folder / versions[-1] / part).path
            for part, versions in history.items()
        ]
        return self._folder.spark.read.schema(self._schema).parquet(*paths)

    def _commit(self, df: DataFrame) -> None:
        version = f"{max(map(int, self._folder.names()), default=0) + 1:012d}"
        output_df = df.select(*self._schema.names).withColumn(
            _PARTITION_COLUMN, self._partition
        )
        writer = output_df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
            _PARTITION_COLUMN
        )
        published = self._folder.publish(version, writer.parquet)
        if published is None:
            raise RuntimeError(f"another job is writing to {self._folder.path}")
        self._own_versions[version] = published

    def _drop_superseded(self, history: dict[str, list[str]]) -> None:
        """Delete this writer's superseded partition versions, keeping one for in-flight readers."""
        for part, versions in history.items():
            for version in self._own_versions.keys() & versions[:-1]:
                (self._own_versions[version] / part).remove()
                if not self._own_versions[version].names():
                    self._own_versions.pop(version).remove()
