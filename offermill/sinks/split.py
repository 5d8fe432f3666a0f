"""Write multiple output tables in a single pass over the input."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.folders import Folder
from offermill.session import use_default_settings

_OUTPUT_COLUMN = "output"

# By default, each task sorts its rows by partition so that only one file is open at a time.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def write_partitioned(rows: DataFrame, column: str, path: str) -> None:
    """Write Parquet partitioned by a low-cardinality ``column``, without a shuffle or sort."""
    with use_default_settings(rows.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        rows.write.partitionBy(column).parquet(path)


def write_split(
    rows: DataFrame,
    output_name: Column,
    table_columns: Mapping[str, Sequence[str]],
    path: str,
) -> dict[str, DataFrame]:
    """Route each row to the table given by ``output_name``, and return the tables as read back.

    ``table_columns`` lists each table's columns; the others are written as null and take no space.
    Each table has its own Parquet directory, ``<path>/output=<name>``, created even if empty.
    """
    projections = {}
    for column in rows.columns:
        table_names = [
            name for name, columns in table_columns.items() if column in columns
        ]
        if table_names:
            projections[column] = F.when(
                F.col(_OUTPUT_COLUMN).isin(table_names), F.col(column)
            )
    routed_df = rows.select(
        *projections, output_name.alias(_OUTPUT_COLUMN)
    ).withColumns(projections)
    write_partitioned(routed_df, _OUTPUT_COLUMN, path)

    tables = {}
    for name, columns in table_columns.items():
        folder = Folder(rows.sparkSession, path) / f"{_OUTPUT_COLUMN}={name}"
        folder.create()
        schema = rows.select(*columns).schema
        tables[name] = rows.sparkSession.read.schema(schema).parquet(folder.path)
    return tables
