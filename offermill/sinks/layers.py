"""A keyed Parquet table whose upsert cost scales with the change size, not the table size."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offermill.folders import Folder, OwnFolder


class MergeOnReadTable:
    """A table that writes each upsert as a layer, ``<path>/<first>-<last>``, and merges on read.

    ``resolve`` deduplicates to one row per key, regardless of row order and repeats, so upserts
    are idempotent. Once ``fan_in`` or more of the newest layers have accumulated, and the oldest
    of them is no larger than the rest combined, they are compacted into one layer spanning their
    versions. Both the layer count and write amplification therefore grow logarithmically with
    table size. Superseded layers are ignored, and deleted if this writer created them. Concurrent
    writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        resolve: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
    ):
        self._folder = Folder(spark, path)
        self._schema = schema
        self._resolve, self._fan_in = resolve, fan_in
        self._own_layers: dict[str, OwnFolder] = {}

    def upsert(self, changes_df: DataFrame) -> None:
        layers = self._layers()
        version = f"{int(layers[-1].partition('-')[2]) + 1 if layers else 1:012d}"
        self._add(f"{version}-{version}", self._resolve(changes_df))
        self._merge_newest([*layers, f"{version}-{version}"])

    def read(self) -> DataFrame:
        return self._resolved(self._layers())

    def _layers(self) -> list[str]:
        """Return the layers not superseded by a compaction, oldest first."""
        widest_ranges = dict(name.split("-") for name in self._folder.names())
        layers, max_version = [], ""
        for first, last in widest_ranges.items():
            if last > max_version:
                layers.append(f"{first}-{last}")
                max_version = last
        return layers

    def _merge_newest(self, layers: list[str]) -> None:
        sizes = [self._folder.size_of(layer) for layer in layers]
        for start in range(len(layers) - self._fan_in + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                name = (
                    f"{layers[start].partition('-')[0]}-{layers[-1].partition('-')[2]}"
                )
                self._add(name, self._resolved(layers[start:]))
                # Keep newly superseded layers until the next compaction, for in-flight readers.
                for stale_layer in self._own_layers.keys() - {name, *layers}:
                    self._own_layers.pop(stale_layer).remove()
                return

    def _resolved(self, layers: list[str]) -> DataFrame:
        paths = [(self._folder / layer).path for layer in layers]
        return self._resolve(
            self._folder.spark.read.schema(self._schema).parquet(*paths)
        )

    def _add(self, name: str, df: DataFrame) -> None:
        published = self._folder.publish(
            name, df.select(*self._schema.names).write.parquet
        )
        if published is None:
            raise RuntimeError(f"another job is writing to {self._folder.path}")
        self._own_layers[name] = published
