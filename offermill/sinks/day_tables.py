"""A long-lived Parquet table partitioned by day, with per-partition compaction and retention."""

import math
from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.folders import Folder, OwnFolder
from offermill.schemas import TableSpec
from offermill.sinks.sorted_files import write_sorted

DAY = "day"
ROWS_PER_FILE = 5_000_000

_FIRST_GENERATION, _EXPIRED = "000000", "expired"
# A restart replays only a stream's last commit.
_MAX_TRACKED_COMMITS = 100


class DayPartitionedTable:
    """Sorted files under ``<path>/day=<date>/<generation>/``. Only the latest generation is read.

    Compacting or expiring a partition publishes its next generation atomically, so an interruption
    neither loses nor duplicates rows. The previous generation is deleted only if this writer created
    it; ``superseded`` lists the rest. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, table: TableSpec):
        self._folder = Folder(spark, path)
        self._table = table
        self._own_generations: dict[str, OwnFolder] = {}
        self._own_commits: list[OwnFolder] = []

    def append(
        self,
        df: DataFrame,
        commit_id: str,
        num_tasks: int | None = None,
        apart: Sequence[str] = (),
    ) -> list[str]:
        """Idempotently append rows with a ``day`` column and return the days that received data.

        The full commit is staged under ``_commits``, then its files are moved to their day
        partitions. A retry moves only the remaining files. Rows that differ in any of the ``apart``
        columns are written to separate files.
        """
        split_cols = {f"{name}_apart": F.col(name) for name in apart}
        output_df = df.select(*self._table.columns, DAY).withColumns(split_cols)

        def write(path: str) -> None:
            write_sorted(
                output_df,
                self._table.sort_by,
                path,
                num_tasks,
                folders=[DAY, *split_cols],
            )

        commits_dir = self._folder / "_commits"
        updated_days = []
        if new_commit := commits_dir.publish(commit_id, write):
            self._own_commits.append(new_commit)
        for name in (commits_dir / commit_id).names():
            if self._move_files(
                commits_dir / commit_id / name, day := name.removeprefix(f"{DAY}=")
            ):
                updated_days.append(day)
        if len(self._own_commits) > _MAX_TRACKED_COMMITS:
            self._own_commits.pop(0).remove()
        return updated_days

    def read(self, days: Iterable[date | str] | None = None) -> DataFrame:
        """Read the given days, or all of them by default. Other partitions are never listed."""
        selected_days = self.days() if days is None else days
        paths = [folder.path for day in selected_days if (folder := self.location(day))]
        return self._folder.spark.read.schema(self._table.ddl).parquet(*paths)

    def days(self) -> list[str]:
        """Return the partition dates in order, including expired ones."""
        return [name.removeprefix(f"{DAY}=") for name in self._folder.names(f"{DAY}=*")]

    def location(self, day: date | str) -> Folder | None:
        generations = self._day(day).names()
        return self._day(day) / generations[-1] if generations else None

    def is_expired(self, day: date | str) -> bool:
        return (self._day(day) / _EXPIRED).exists()

    def merge(self, day: str, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Compact a partition that has more than ``ceil(row_count / rows_per_file)`` files."""
        df = self.read([day])
        num_files = len(df.inputFiles())
        if num_files > 1 and num_files > (
            target_files := math.ceil(df.count() / rows_per_file)
        ):
            generation = f"{int(self._day(day).names()[-1]) + 1:06d}"
            self._replace(
                day,
                generation,
                lambda path: write_sorted(df, self._table.sort_by, path, target_files),
            )

    def maintain(
        self, keep_days: int | None = None, rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        """Expire partitions at least ``keep_days`` older than the latest, and compact the rest.

        The latest partition is still open and is left untouched. A second call is a no-op.
        """
        if keep_days is not None and keep_days < 1:
            raise ValueError("at least the open day must be kept")
        days = self.days()
        for day in days[:-1]:
            if keep_days and day <= str(
                date.fromisoformat(days[-1]) - timedelta(keep_days)
            ):
                self._replace(
                    day,
                    _EXPIRED,
                    lambda path: Folder(self._folder.spark, path).create(),
                )
            else:
                self.merge(day, rows_per_file)

    def superseded(self) -> list[str]:
        """Return the paths of stale generations left by earlier runs, which are safe to delete."""
        partitions = map(self._day, self.days())
        return [
            (partition / name).path
            for partition in partitions
            for name in partition.names()[:-1]
        ]

    def _day(self, day: date | str) -> Folder:
        return self._folder / f"{DAY}={day}"

    def _move_files(self, source: Folder, day: str) -> bool:
        files = source.data_files()
        if not files or self.is_expired(day):
            return False
        if (target := self.location(day)) is None:
            target = OwnFolder(source.spark, (self._day(day) / _FIRST_GENERATION).path)
            target.create()
            self._own_generations[day] = target
        for file in files:
            *_, parent, name = file.path.split("/")
            file.move_to(
                target
                / name.replace(".parquet", f".{parent.partition('=')[2]}.parquet")
            )
        return True

    def _replace(self, day: str, generation: str, write) -> None:
        if published := self._day(day).publish(generation, write):
            if day in self._own_generations:
                self._own_generations[day].remove()
            self._own_generations[day] = published
