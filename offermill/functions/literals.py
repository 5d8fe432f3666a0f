"""Embed small constant datasets in a query plan with one JVM call and no Python worker."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.schemas import ddl


def literal_array(rows: Iterable[Sequence], columns: Mapping[str, str]) -> Column:
    """Build a constant array of structs from Python tuples of strings and numbers."""
    rows_json = json.dumps([dict(zip(columns, row, strict=True)) for row in rows])
    return F.from_json(F.lit(rows_json), f"array<struct<{ddl(columns)}>>")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from Python tuples of strings and numbers."""
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(literal_array(rows, columns))
    )
