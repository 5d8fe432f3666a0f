"""Stage intermediate tables in shared storage, where they survive executor loss."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from offermill.folders import OwnFolder
from offermill.session import use_default_settings
from offermill.workspace import new_scratch_path

_STAGING_SPARK_CONF = {
    # Shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys across tasks, even if that adds a shuffle to the next step.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Small row groups and frequent size checks bound memory use when rows contain full texts.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    spark = df.sparkSession
    with use_default_settings(spark, _STAGING_SPARK_CONF):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a table that backs a returned DataFrame, so it is never deleted here."""
    return materialize_to_parquet(df, new_scratch_path(df.sparkSession, purpose))


class ScratchDir:
    """A temporary directory for an operator's intermediate tables, deleted on context exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._folder = OwnFolder(spark, new_scratch_path(spark, purpose))
        self._tables: list[tuple[DataFrame, OwnFolder]] = []

    def __enter__(self) -> Self:
        self._folder.create()
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def table(self, df: DataFrame) -> DataFrame:
        path = (self._folder / f"step-{len(self._tables) + 1}").path
        table = materialize_to_parquet(df, path)
        self._tables.append((table, OwnFolder(df.sparkSession, path)))
        return table

    def discard(self, table: DataFrame) -> None:
        """Delete a table staged in this directory. Call only when it will not be read again."""
        (folder,) = [
            folder for staged_table, folder in self._tables if staged_table is table
        ]
        folder.remove()
