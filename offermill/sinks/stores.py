"""Result table stores: the base class and Parquet backend. See ``jdbc`` for databases."""

import logging
import math
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.folders import Folder
from offermill.functions.times import utc_date
from offermill.operators.cleaning import clean_for_store, conform_to_schema
from offermill.schemas import TableSpec, quoted
from offermill.sinks.day_tables import DAY, DayPartitionedTable
from offermill.sinks.strict import flag_rejected_rows, write_with_fallback
from offermill.workspace import cached

log = logging.getLogger(__name__)

_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 5_000_000


class Store(ABC):
    """A database of append-only result tables.

    If a ``rejects`` directory is set, rejected rows are written to ``<rejects>/<table>/<commit>/``
    with a ``reason``, and the rest of the batch is stored. A ``strict`` store is known to reject
    all nulls and out-of-range timestamps, so those rows are filtered out before the write.
    """

    def __init__(
        self, spark: SparkSession, rejects: str | None = None, strict: bool = False
    ):
        if strict and rejects is None:
            raise ValueError("a strict store needs a folder for its rejects")
        self.spark = spark
        self._rejects, self._strict = rejects, strict

    def set_up(self, tables: Iterable[TableSpec]) -> None:
        """Create any missing tables, and raise if a table lacks an expected column."""
        for table in tables:
            self._create(table)
            if missing := self._missing_columns(table):
                raise RuntimeError(
                    f"table {table.name} lacks {', '.join(sorted(missing))}"
                )

    def append(self, table: TableSpec, df: DataFrame, commit_id: str) -> int:
        """Clean, conform and append rows in the table's sort order; return the accepted count.

        Appends are idempotent per commit. Empty input writes nothing, and the number of write
        tasks scales with the row count. Write failures other than row rejections are raised.
        """
        with cached(conform_to_schema(clean_for_store(df), table)) as conformed_df:
            valid_df = self._reject_foreseeable(table, conformed_df, commit_id)
            count = valid_df.count()
            if count:
                count -= self._write_or_reject(
                    table, valid_df, self._tasks_for(count), commit_id
                )
                if log.isEnabledFor(logging.DEBUG):
                    log.debug(
                        "first rows: %s", valid_df.orderBy(*table.sort_by).take(2)
                    )
        log.info("%s: %d rows in commit %s", table.name, count, commit_id)
        return count

    @abstractmethod
    def read(self, table: TableSpec) -> DataFrame:
        """Return the current contents of the table."""

    @abstractmethod
    def _create(self, table: TableSpec) -> None: ...

    @abstractmethod
    def _missing_columns(self, table: TableSpec) -> set[str]: ...

    @abstractmethod
    def _write(
        self, table: TableSpec, num_tasks: int, df: DataFrame, commit_id: str
    ) -> None:
        """Write the rows once per commit, or raise ``RowsRejectedError`` if any are invalid."""

    def _undo(self, table: TableSpec, commit_id: str) -> None:
        """Roll back a rejected write. This is a no-op for stores with atomic writes."""

    def _required_columns(self, table: TableSpec) -> list[str]:
        """Return the columns that the store declares as non-nullable."""
        return []

    def _reject_foreseeable(
        self, table: TableSpec, df: DataFrame, commit_id: str
    ) -> DataFrame:
        required_cols = None if self._strict else self._required_columns(table)
        if self._rejects is None or required_cols == []:
            return df
        flagged_df = flag_rejected_rows(df, table, required_cols)
        rejected_df = flagged_df.filter("refused_column IS NOT NULL")
        if not rejected_df.isEmpty():
            reason = F.concat("refused_column", F.lit(" is null or out of range"))
            self._reject(
                table, rejected_df.withColumn("reason", reason), commit_id, "foreseen"
            )
        return flagged_df.filter("refused_column IS NULL").drop("refused_column")

    def _write_or_reject(
        self, table: TableSpec, df: DataFrame, num_tasks: int, commit_id: str
    ) -> int:
        write = partial(self._write, table, num_tasks)
        rollback = partial(self._undo, table)
        if self._rejects is None:
            write(df, commit_id)
        elif (
            rejected_df := write_with_fallback(df, commit_id, write, rollback)
        ) is not None:
            self._reject(table, rejected_df, commit_id, "tried")
            return rejected_df.count()
        return 0

    def _reject(
        self, table: TableSpec, rejected_df: DataFrame, commit_id: str, kind: str
    ) -> None:
        folder = Folder(self.spark, self._rejects) / table.name / commit_id
        folder.publish(kind, rejected_df.write.parquet)
        log.warning("%s: refused rows are in %s", table.name, folder.path)

    def _tasks_for(self, row_count: int) -> int:
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        max_useful_tasks = math.ceil(row_count / _MIN_ROWS_PER_TASK)
        return max(
            min(shuffle_partitions, max_useful_tasks),
            math.ceil(row_count / _MAX_ROWS_PER_TASK),
        )


class ParquetStore(Store):
    """An exactly-once store with one ``DayPartitionedTable`` per table under ``<path>/<table>``.

    When a writer advances to a later day, it compacts the small files of its earlier days.
    If ``database`` is set, the tables are also registered in the catalog, partitioned by ``day``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        database: str | None = None,
        rejects: str | None = None,
        strict: bool = False,
    ):
        super().__init__(spark, rejects, strict)
        self._folder = Folder(spark, path).qualified()
        self._database = database
        self._tables: dict[str, DayPartitionedTable] = {}
        self._open_days: dict[str, set[str]] = defaultdict(set)

    def read(
        self, table: TableSpec, days: Iterable[date | str] | None = None
    ) -> DataFrame:
        return self._files(table).read(days)

    def maintain(self, table: TableSpec, keep_days: int | None = None) -> list[str]:
        """Compact and expire closed day partitions. Return the directories now safe to delete."""
        day_table = self._files(table)
        day_table.maintain(keep_days)
        self._register(table, day_table.days())
        return day_table.superseded()

    def _create(self, table: TableSpec) -> None:
        folder = self._folder / table.name
        folder.publish_text("_columns", " ".join(table.columns))
        if unexpected := [
            name for name in folder.names() if not name.startswith(f"{DAY}=")
        ]:
            raise RuntimeError(
                f"{folder.path} is not filed by day: it holds {unexpected[0]}"
            )
        if self._database is None:
            return
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self._database)} LOCATION :path",
            args={"path": self._folder.path},
        )
        database = self.spark.catalog.getDatabase(quoted(self._database))
        location = Folder(self.spark, unquote(database.locationUri))
        if location.qualified() != self._folder:
            raise RuntimeError(f"database {self._database} lies in {location.path}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name(table)} ({table.ddl}, {DAY} date)"
            f" USING parquet PARTITIONED BY ({DAY}) LOCATION :path",
            args={"path": folder.path},
        )
        self._register(table, self._files(table).days())

    def _missing_columns(self, table: TableSpec) -> set[str]:
        return set(table.columns) - set(
            (self._folder / table.name).read_text("_columns").split()
        )

    def _write(
        self, table: TableSpec, num_tasks: int, df: DataFrame, commit_id: str
    ) -> None:
        day = F.col(table.filed_by) if table.filed_by else F.current_timestamp()
        day = day if table.columns.get(table.filed_by) == "date" else utc_date(day)
        dated_df = df.withColumn(DAY, F.coalesce(day, F.lit(date(1970, 1, 1))))
        written_days = self._files(table).append(dated_df, commit_id, num_tasks)
        closed_days = {
            day
            for day in self._open_days[table.name]
            if written_days and day < min(written_days)
        }
        for day in closed_days:
            self._files(table).merge(day)
        self._open_days[table.name] = self._open_days[table.name] - closed_days | set(
            written_days
        )
        self._register(table, [*closed_days, *written_days])

    def _register(self, table: TableSpec, days: Iterable[str]) -> None:
        """Point each day's catalog partition at that day's current generation."""
        if self._database is None:
            return
        table_name = self._name(table)
        partition_spec = f"PARTITION ({DAY} = :day)"
        for day in days:
            if folder := self._files(table).location(day):
                for clause in (
                    f"ADD IF NOT EXISTS {partition_spec}",
                    f"{partition_spec} SET",
                ):
                    statement = f"ALTER TABLE {table_name} {clause} LOCATION :path"
                    self.spark.sql(statement, args={"day": day, "path": folder.path})
        self.spark.catalog.refreshTable(table_name)

    def _files(self, table: TableSpec) -> DayPartitionedTable:
        day_table = DayPartitionedTable(
            self.spark, (self._folder / table.name).path, table
        )
        return self._tables.setdefault(table.name, day_table)

    def _name(self, table: TableSpec) -> str:
        return f"{quoted(self._database)}.{quoted(table.name)}"
