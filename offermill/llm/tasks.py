"""Helpers for running NumPy code in Spark tasks, on slices small enough to bound worker memory."""

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from offermill.llm import arrays
from offermill.workspace import ship_library

SLICE_SIZE = 2**20


def iter_column_slices(column: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices of about ``size`` bytes (text columns) or elements (list columns)."""
    unpack = arrays.from_lists if pa.types.is_list(column.type) else arrays.from_binary
    return arrays.iter_row_slices(unpack(column)[1], size)


def map_column(
    column: Column,
    function: Callable[[pa.Array], pa.Array],
    result: str,
    size: int = SLICE_SIZE,
) -> Column:
    """Apply ``function`` to slices of a text or list column, which must not contain nulls."""
    ship_library(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_column_slices(batch, size):
                yield function(batch[row_slice]).cast(arrow_type)

    return F.arrow_udf(apply, result)(column)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[list]],
    result: str,
) -> DataFrame:
    """Apply ``function`` to the record batches of each partition.

    ``function`` yields lists of columns that match the DDL schema ``result``.
    """
    ship_library(rows.sparkSession)
    schema = to_arrow_schema(DataType.fromDDL(result))

    def apply(batches):
        return (
            pa.record_batch(columns, schema=schema) for columns in function(batches)
        )

    return rows.mapInArrow(apply, result)


def map_rows(
    rows: DataFrame, function: Callable[..., Iterable[tuple]], result: str
) -> DataFrame:
    """Flat-map ``function`` over the rows, passing each row's columns as keyword arguments."""

    def apply(batches):
        for batch in batches:
            for start in range(0, len(batch), 128):
                input_rows = batch.slice(start, 128).to_pylist()
                if output_rows := [
                    output for row in input_rows for output in function(**row)
                ]:
                    yield [list(column) for column in zip(*output_rows)]

    return map_batches(rows, apply, result)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    function: Callable[[pa.RecordBatch], list],
    result: str,
) -> DataFrame:
    """Apply ``function`` to each group. The caller must ensure that group sizes are bounded."""
    ship_library(rows.sparkSession)
    schema = to_arrow_schema(DataType.fromDDL(result))

    def apply(group: pa.Table) -> pa.Table:
        return pa.table(function(group.combine_chunks().to_batches()[0]), schema=schema)

    return rows.groupBy(*keys).applyInArrow(apply, result)


def map_buckets(
    rows: DataFrame,
    n_buckets: int,
    function: Callable[[pa.RecordBatch], list],
    result: str,
) -> DataFrame:
    """Apply ``function`` to each group of rows with the same ``bucket`` in ``[0, n_buckets)``.

    Buckets are assigned to partitions round-robin, because hashing so few keys would cause skew.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("bucket", F.col("bucket").cast("int"))
    partitioned = rows.repartitionById(min(n_partitions, n_buckets), "bucket")
    return map_groups(partitioned, ["bucket"], function, result)


def choose_bucket_count(spark: SparkSession, items: int, items_per_bucket: int) -> int:
    """Return a bucket count large enough to bound bucket size and keep every core busy."""
    return max(
        math.ceil(items / items_per_bucket), spark.sparkContext.defaultParallelism
    )
