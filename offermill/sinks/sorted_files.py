"""Parquet files ordered by sort key, so that key-range queries can skip files."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offermill.functions.literals import create_literal_df
from offermill.session import use_default_settings

# Spark's default, INT96, has no min/max statistics, which prevents data skipping.
_TIMESTAMP_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}
_PART_FILE_RE = re.compile(r"part-(\d+)-.*c(\d+)\.")


def sort_by_range(
    df: DataFrame, sort_by: Sequence[str], files: int | None = None
) -> DataFrame:
    """Range-partition and sort the rows. Partitions overlap only on equal keys.

    Rows are salted with a hash of their content and input partition ID, so a skewed key is spread
    over adjacent partitions even if its rows are identical.
    """
    salted_df = df.withColumn("_tie", F.xxhash64(F.spark_partition_id(), *df.columns))
    partitioned_df = salted_df.repartitionByRange(
        *([files] if files else []), *sort_by, "_tie"
    )
    return partitioned_df.drop("_tie").sortWithinPartitions(*sort_by)


def write_sorted(
    df: DataFrame,
    sort_by: Sequence[str],
    path: str,
    files: int | None = None,
    folders: Sequence[str] = (),
) -> None:
    """Write Parquet files whose names and rows are in key order. Spark sizes them by default.

    ``folders`` lists optional partition columns; the ordering then holds within each partition.
    """
    sorted_df = sort_by_range(df, [*folders, *sort_by], files)
    with use_default_settings(df.sparkSession, _TIMESTAMP_PUSHDOWN_SETTINGS):
        sorted_df.write.parquet(path, partitionBy=list(folders) or None)


def read_with_positions(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    return with_positions(spark.read.schema(schema).parquet(path))


def with_positions(df: DataFrame) -> DataFrame:
    """Add the 1-based index of each row's file (``file_no``) and within that file (``row_no``)."""
    file_names = [uri.rsplit("/", 1)[1] for uri in df.inputFiles()]
    file_names.sort(
        key=lambda name: (*map(int, _PART_FILE_RE.match(name).groups()), name)
    )
    column_types = {"file_no": "int", "file_name": "string"}
    files_df = create_literal_df(
        df.sparkSession, enumerate(file_names, 1), column_types
    )
    indexed_df = df.selectExpr(
        "*", "_metadata.file_name", "_metadata.row_index + 1 AS row_no"
    )
    return indexed_df.join(files_df, "file_name").select(
        *df.columns, "file_no", "row_no"
    )
