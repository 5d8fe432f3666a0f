"""Append-only Parquet tables with idempotent writes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from offermill.folders import Folder
from offermill.operators.cleaning import clean_for_store, conform_to_schema
from offermill.schemas import TableSpec
from offermill.workspace import cached

DELIVERY_KEY = {"row_id": "bigint", "batch_id": "bigint"}


class AppendTable:
    """A Parquet table with one subdirectory per commit. The root is created if missing."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._folder = Folder(spark, path)
        self._schema = schema
        self._folder.create()

    def append(self, df: DataFrame, commit_id: str) -> None:
        """Append the rows, unless this commit already exists."""
        if not self._folder.publish(commit_id, df.write.parquet):
            # A replayed micro-batch must still be evaluated, or the query would lose its state.
            df.write.format("noop").mode("append").save()

    def read(self) -> DataFrame:
        return self._load(self._folder.spark.read)

    def stream(self) -> DataFrame:
        """Read the table's commits as a stream."""
        return self._load(self._folder.spark.readStream)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return reader.schema(self._schema).parquet(
            self._folder.path, recursiveFileLookup=True
        )


class DeliveryTable:
    """A table of cleaned rows from numbered deliveries, partitioned as ``batch_id=<n>``.

    Rows are deduplicated against the table on ``batch_id`` and ``row_id``, so a delivery may be
    split or redelivered across micro-batches, and a retry completes a partial write. Only the
    partitions of incoming deliveries are scanned.
    """

    def __init__(self, spark: SparkSession, path: str, table: TableSpec):
        self._table = TableSpec(
            table.name, {**DELIVERY_KEY, **table.columns}, table.sort_by
        )
        self._folder = Folder(spark, path)
        self._folder.create()

    def deliver(self, df: DataFrame) -> int:
        """Append the rows that are not already stored and return their count."""
        with cached(conform_to_schema(clean_for_store(df), self._table)) as incoming_df:
            existing_df = self.read(
                n for (n,) in incoming_df.select("batch_id").distinct().collect()
            )
            with cached(
                incoming_df.join(existing_df, list(DELIVERY_KEY), "left_anti")
            ) as new_df:
                count = new_df.count()
                if count:
                    rebalanced_df = new_df.hint("rebalance", "batch_id")
                    sorted_df = rebalanced_df.sortWithinPartitions(
                        "batch_id", *self._table.sort_by
                    )
                    sorted_df.write.parquet(
                        self._folder.path, "append", partitionBy="batch_id"
                    )
        return count

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given deliveries, or all of them by default."""
        folders = [self._folder]
        if batch_ids is not None:
            folders = filter(
                Folder.exists, (self._folder / f"batch_id={n}" for n in batch_ids)
            )
        reader = self._folder.spark.read.schema(self._table.ddl)
        stored_df = reader.option("basePath", self._folder.path).parquet(
            *[f.path for f in folders]
        )
        return stored_df.select(*self._table.columns)
