"""Tests for day-partitioned tables: partition pruning, compaction, retention and crash recovery."""

from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from offermill.folders import Folder
from offermill.plans import load_equivalent_sql, storage
from offermill.schemas import MINUTE_STATS
from offermill.sinks.day_tables import DayPartitionedTable
from offermill.sinks.stores import ParquetStore
from offermill.sources.tables import read_table
from offermill.streaming.deliveries import (
    ANOMALIES_BY_ARRIVAL,
    append_anomalies_by_arrival,
)
from tests.helpers import assert_matches_sql, assert_same_rows, data_files, collect_rows


def minutes(spark, *days: int):
    """Return ten event times, one minute apart, for each given day of January 1970."""
    offsets_df = spark.range(10).select("id", F.explode(F.lit(list(days))).alias("day"))
    return offsets_df.selectExpr("timestamp((day - 1) * 86400 + id * 60) AS event_time")


def create_parquet_store(spark, path, database=None) -> ParquetStore:
    store = ParquetStore(spark, str(path), database)
    store.set_up([MINUTE_STATS])
    return store


def test_prunes_partitions_and_compacts_on_day_rollover(spark, tmp_path):
    store = create_parquet_store(spark, tmp_path, "by_day")
    for commit_id, days in enumerate([[1], [1], [1, 2], [2]]):
        store.append(MINUTE_STATS, minutes(spark, *days), str(commit_id))
    first_day_df = store.read(MINUTE_STATS, [date(1970, 1, 1)])
    assert (first_day_df.count(), len(first_day_df.inputFiles())) == (30, 1)
    assert len(data_files(tmp_path)) == 3
    assert spark.table("by_day.minute_stats").count() == 50
    for file in data_files(tmp_path / "minute_stats" / "day=1970-01-02"):
        file.write_text("corrupted for the test")
    assert spark.table("by_day.minute_stats").filter("day = '1970-01-01'").count() == 30


def test_maintenance_supersedes_files_from_other_runs_without_deleting_them(
    spark, tmp_path
):
    for commit_id in "ab":
        create_parquet_store(spark, tmp_path).append(
            MINUTE_STATS, minutes(spark, 1, 2, 3), commit_id
        )
    files_before = data_files(tmp_path)
    store = create_parquet_store(spark, tmp_path, "kept_up")
    assert len(store.maintain(MINUTE_STATS, keep_days=2)) == 2
    store.append(MINUTE_STATS, minutes(spark, 1, 2, 3), "b")
    assert set(files_before) < set(data_files(tmp_path))
    assert len(store.read(MINUTE_STATS).inputFiles()) == 3
    assert (
        store.read(MINUTE_STATS).count()
        == spark.table("kept_up.minute_stats").count()
        == 40
    )


def test_retry_completes_commit_interrupted_between_partitions(
    spark, tmp_path, monkeypatch
):
    original_move_to = Folder.move_to

    def fail_on_second_partition(source, target):
        if "1970-01-02" in target.path:
            raise OSError("power cut")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "move_to", fail_on_second_partition)
        create_parquet_store(spark, tmp_path).append(
            MINUTE_STATS, minutes(spark, 1, 2, 3), "1"
        )
    create_parquet_store(spark, tmp_path).append(
        MINUTE_STATS, minutes(spark, 1, 2, 3), "1"
    )
    stored_df = (
        create_parquet_store(spark, tmp_path).read(MINUTE_STATS).select("event_time")
    )
    assert_same_rows(collect_rows(stored_df), collect_rows(minutes(spark, 1, 2, 3)))


def test_anomaly_store_retains_five_days_in_sorted_files(spark, data_dir, tmp_path):
    expected_sql = f"""
        SELECT row_id, a.batch_id, received_at::DATE AS arrival_date,
               date_trunc('second', timestamp) AS timestamp, anomaly_type, a.product_name,
               price::DOUBLE AS price, a.category
        FROM ({load_equivalent_sql("cleaned_anomalies")}) a JOIN offer_archive USING (row_id)
        QUALIFY arrival_date > max(arrival_date) OVER () - 5"""
    anomalies = storage.maintain_anomaly_store(spark, data_dir, str(tmp_path))
    assert_matches_sql(anomalies.drop("file_no", "row_no"), data_dir, expected_sql)
    rows_by_file = defaultdict(list)
    rows = collect_rows(anomalies.orderBy("row_no"))
    for row in rows:
        rows_by_file[row["file_no"]].append(row)
    open_day = max((row["arrival_date"] for row in rows), default=None)
    closed_days = []
    for file_rows in rows_by_file.values():
        sort_keys = [
            (row["timestamp"] is not None, row["timestamp"]) for row in file_rows
        ]
        assert sort_keys == sorted(sort_keys) and file_rows[-1]["row_no"] == len(
            file_rows
        )
        (day,) = {row["arrival_date"] for row in file_rows}
        if day == open_day:
            assert len({row["batch_id"] for row in file_rows}) == 1
        else:
            assert day not in closed_days and open_day - day < timedelta(5)
            closed_days.append(day)
    files_before = data_files(tmp_path)
    reopened_table = DayPartitionedTable(spark, str(tmp_path), ANOMALIES_BY_ARRIVAL)
    assert (
        append_anomalies_by_arrival(
            read_table(spark, data_dir, "offer_archive"), reopened_table
        )
        == 0
    )
    reopened_table.maintain(keep_days=5)
    assert data_files(tmp_path) == files_before and len(files_before) == len(
        rows_by_file
    )
