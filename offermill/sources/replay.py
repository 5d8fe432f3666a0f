"""Replay stored rows as a stream of controlled micro-batches, to observe a job over time."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from offermill.folders import Folder
from offermill.sinks.split import write_partitioned
from offermill.sources.tables import read_table, stream_table


class StreamReplay:
    """Replay rows block by block, in ascending order of the integer expression ``block_id``.

    All blocks are staged in one pass. A block is released by moving its directory into the
    stream's source directory, so it can contain any number of files and is read in parallel.
    Reusing the ``path`` of an earlier replay resumes where that replay stopped.
    """

    def __init__(self, df: DataFrame, block_id: Column, path: str):
        root = Folder(df.sparkSession, path)
        self._waiting = root / "waiting"
        self._arrived = root / "arrived"
        self._schema = df.schema
        blocks_df = df.withColumn("block", block_id)
        root.publish("waiting", partial(write_partitioned, blocks_df, "block"))
        self._arrived.create()
        released_names = self._arrived.names()
        block_names = released_names + self._waiting.names()
        self._released = len(released_names)
        self._blocks = sorted(
            block_names, key=lambda name: int(name.removeprefix("block="))
        )

    def release(self, num_blocks: int) -> None:
        """Release the first ``num_blocks`` blocks to the stream, skipping any already released."""
        for name in self._blocks[self._released : num_blocks]:
            (self._waiting / name).move_to(self._arrived / name)
            self._released += 1

    def block(self, index: int) -> DataFrame:
        """Read the already released block at ``index``. The result is empty past the last block."""
        paths = [
            (self._arrived / name).path for name in self._blocks[index : index + 1]
        ]
        return self._arrived.spark.read.schema(self._schema).parquet(*paths)

    def stream(self) -> DataFrame:
        reader = self._arrived.spark.readStream.schema(self._schema)
        return reader.option("recursiveFileLookup", True).parquet(self._arrived.path)


def stream_in_batches(
    spark: SparkSession, data_dir: str, name: str, max_batches: int, scratch_dir: str
) -> DataFrame:
    """Stream a table in up to ``max_batches`` micro-batches, in no particular order.

    A directory is read in place, a subset of its files per trigger. A single-file table cannot be
    split that way, so it is first rewritten as multiple files under ``scratch_dir``.
    """
    df = read_table(spark, data_dir, name)
    files = df.inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        writer = df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / max_batches)
        )
        Folder(spark, scratch_dir).publish(f"{name}.parquet", writer.parquet)
        data_dir = scratch_dir
        files = read_table(spark, scratch_dir, name).inputFiles()
    return stream_table(
        spark, data_dir, name, max(math.ceil(len(files) / max_batches), 1)
    )
