"""Tests for store and table contents after appends, replays, upserts and failures."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from offermill.folders import Folder
from offermill.plans import load_equivalent_sql, storage
from offermill.schemas import ANOMALIES, HOURLY_TRENDS, RESULT_TABLES, TableSpec
from offermill.sinks.appends import DeliveryTable
from offermill.sinks.jdbc import JdbcStore
from offermill.sinks.layers import MergeOnReadTable
from offermill.sinks.sorted_files import read_with_positions, write_sorted
from offermill.sinks.sql_dump import write_inserts
from offermill.sinks.stores import ParquetStore
from offermill.sinks.strict import RowsRejectedError, write_with_fallback
from offermill.sinks.upserts import UpsertTable
from offermill.sources.tables import read_table, stream_table
from offermill.streaming.deliveries import append_new_anomalies, store_deliveries
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    index_by,
    data_files,
    create_df,
    collect_rows,
    run_sql,
    read_table_rows,
)


@pytest.fixture(params=["parquet", "jdbc"])
def store(request, spark, tmp_path):
    if request.param == "jdbc":
        return JdbcStore(spark, request.getfixturevalue("jdbc_url"))
    return ParquetStore(spark, f"{tmp_path}/it's a store")


def test_store_cleans_and_casts_appended_rows(spark, store):
    store.set_up(RESULT_TABLES)
    assert all(store.read(table).isEmpty() for table in RESULT_TABLES)
    rows = [(None, "café", datetime(2025, 3, 1, 1, 2, 3, 999_999)), (7, None, None)]
    anomalies_df = create_df(
        spark, rows, "price int, category string, timestamp timestamp"
    )
    assert store.append(ANOMALIES, anomalies_df, "1") == 2
    assert (
        store.append(
            HOURLY_TRENDS, create_df(spark, [[date(2025, 3, 1)]], "date date"), "1"
        )
        == 1
    )
    store.set_up(RESULT_TABLES)
    assert {tuple(row.values()) for row in collect_rows(store.read(ANOMALIES))} == {
        (datetime(2025, 3, 1, 1, 2, 3), None, None, 0.0, "caf"),
        (None, None, None, 7.0, None),
    }
    assert tuple(store.read(HOURLY_TRENDS).first()) == (
        date(2025, 3, 1),
        0,
        None,
        0,
        0,
        0,
        0,
    )


def test_store_setup_fails_on_schema_mismatch(store):
    store.set_up([TableSpec("anomalies", {"timestamp": "timestamp"}, ("timestamp",))])
    with pytest.raises(RuntimeError, match="lacks"):
        store.set_up(RESULT_TABLES)


def test_parquet_store_skips_replays_and_empty_batches(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path), database="replayed")
    store.set_up(RESULT_TABLES)
    prices_df = spark.range(10).toDF("price")
    store.append(ANOMALIES, prices_df.limit(0), "0")
    assert not [entry for entry in (tmp_path / "anomalies").iterdir() if entry.is_dir()]
    store.append(ANOMALIES, prices_df, "1")
    store.append(ANOMALIES, prices_df, "1")
    assert len(data_files(tmp_path)) == 1
    assert (
        store.read(ANOMALIES).count() == spark.table("replayed.anomalies").count() == 10
    )
    assert len(spark.catalog.listTables("replayed")) == 3


def test_strict_store_quarantines_rejected_rows(spark, jdbc_url, tmp_path):
    store = JdbcStore(spark, jdbc_url, rejects=str(tmp_path), strict=True)
    store.set_up([ANOMALIES])
    rows = [
        (datetime(2025, 1, 1), "kept", "", None, "c"),
        (datetime(2025, 1, 1), "nameless", None, 1.0, None),
        (datetime(2107, 1, 1), "far ahead", "n", 1.0, "c"),
    ]
    assert store.append(ANOMALIES, create_df(spark, rows, ANOMALIES.ddl), "7") == 1
    assert [row["anomaly_type"] for row in collect_rows(store.read(ANOMALIES))] == [
        "kept"
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/anomalies/7/*")
    invalid_columns = dict(
        rejected_df.select("anomaly_type", "refused_column").collect()
    )
    assert invalid_columns == {"nameless": "product_name", "far ahead": "timestamp"}


def test_jdbc_store_writes_valid_rows_once_despite_constraint_violations(
    spark, jdbc_url, tmp_path
):
    def open_store() -> JdbcStore:
        store = JdbcStore(spark, jdbc_url, rejects=str(tmp_path), database="shop")
        store.set_up([ANOMALIES])
        return store

    store = open_store()
    store.execute('ALTER TABLE shop.anomalies ADD CHECK ("price" <> 13)')
    store.execute('ALTER TABLE shop.anomalies ALTER COLUMN "timestamp" NOT NULL')
    df = spark.range(20).selectExpr(
        "id AS price", "timestamp(nullif(id, 4)) AS timestamp"
    )
    assert store.append(ANOMALIES, df, "1") == 18
    assert store.append(ANOMALIES, df.filter("price = 0"), "10") == 1
    assert open_store().append(ANOMALIES, df, "1") == 18
    prices = sorted(row["price"] for row in collect_rows(store.read(ANOMALIES)))
    assert prices == [0, *(price for price in range(20) if price not in (4, 13))]
    rejects = index_by(
        "price", collect_rows(spark.read.parquet(f"{tmp_path}/anomalies/1/*"))
    )
    assert rejects.keys() == {4, 13}
    assert (
        "timestamp is null" in rejects[4]["reason"]
        and "constraint" in rejects[13]["reason"]
    )
    store.execute('ALTER TABLE shop.anomalies DROP COLUMN "category"')
    with pytest.raises(Exception, match="category"):
        store.append(ANOMALIES, df, "2")


def test_append_is_idempotent_per_commit_id(spark, store):
    store.set_up([ANOMALIES])
    for commit_id in ("1", "2", "2"):
        store.append(ANOMALIES, spark.range(5).toDF("price"), commit_id)
    assert store.read(ANOMALIES).count() == 10


def test_store_without_database_name_does_not_modify_catalog(spark, small_dir):
    databases = spark.catalog.listDatabases()
    storage.sink_create_tables(spark, small_dir)
    assert spark.catalog.listDatabases() == databases


def test_database_name_cannot_map_to_two_locations(spark, tmp_path):
    ParquetStore(spark, f"{tmp_path}/a", database="taken").set_up([ANOMALIES])
    with pytest.raises(RuntimeError, match="lies in"):
        ParquetStore(spark, f"{tmp_path}/b", database="taken").set_up([ANOMALIES])


def test_failed_write_publishes_nothing_and_can_be_retried(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    failing_df = spark.range(8).selectExpr(
        "if(id = 7, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        folder.publish("batch", failing_df.write.parquet)
    assert folder.names() == []
    assert folder.publish("batch", spark.range(8).write.parquet)
    assert not folder.publish("batch", failing_df.write.parquet)


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_deliveries_are_stored_exactly_once_regardless_of_batching(
    spark, awkward_dir, tmp_path, files_per_batch
):
    offers_df = stream_table(spark, awkward_dir, "offer_archive", files_per_batch)
    table = store_deliveries(offers_df, str(tmp_path))
    files = data_files(tmp_path)
    assert (
        append_new_anomalies(read_table(spark, awkward_dir, "offer_archive"), table)
        == 0
    )
    assert data_files(tmp_path) == files
    expected_sql = f"""
        SELECT * REPLACE (date_trunc('second', timestamp) AS timestamp, price::DOUBLE AS price)
        FROM ({load_equivalent_sql("cleaned_anomalies")})"""
    assert_matches_sql(table.read(), awkward_dir, expected_sql)


def test_append_does_not_read_files_of_other_deliveries(spark, small_dir, tmp_path):
    offers_df = read_table(spark, small_dir, "offer_archive")
    offers_df = offers_df.withColumn("batch_id", F.col("row_id") % 2)
    table = DeliveryTable(spark, str(tmp_path), ANOMALIES)
    assert append_new_anomalies(offers_df.filter("batch_id = 0"), table) > 0
    for file in data_files(tmp_path):
        file.write_text("corrupted for the test")
    assert append_new_anomalies(offers_df.filter("batch_id = 1"), table) > 0
    assert append_new_anomalies(offers_df.filter("batch_id = 1"), table) == 0


def test_merge_on_read_writes_scale_with_batch_size_not_table_size(spark, tmp_path):
    def get_max_value_per_id(df):
        return df.groupBy("id").agg(F.max("value").alias("value"))

    def make_batch(num_rows: int, value: int):
        return spark.range(num_rows).select(
            F.xxhash64("id").alias("id"), F.lit(value).alias("value")
        )

    table = MergeOnReadTable(
        spark, str(tmp_path), make_batch(0, 0).schema, get_max_value_per_id, fan_in=3
    )
    table.upsert(make_batch(20_000, 0))
    base_files, row_counts = data_files(tmp_path), {}
    for value in (1, 2, 3, 4, 5, 6, 7, 7, 2):
        table.upsert(make_batch(10, value))
        row_counts |= {
            file: pq.read_metadata(file).num_rows for file in data_files(tmp_path)
        }
    assert (
        sum(count for file, count in row_counts.items() if file not in base_files)
        <= 2 * 9 * 10
    )
    assert (
        set(base_files) <= set(data_files(tmp_path))
        and len(list(tmp_path.iterdir())) <= 7
    )
    reopened = MergeOnReadTable(
        spark, str(tmp_path), make_batch(0, 0).schema, get_max_value_per_id
    )
    assert dict(reopened.read().groupBy("value").count().collect()) == {
        0: 19_990,
        7: 10,
    }


def test_upsert_rewrites_only_affected_partitions_and_deletes_only_its_own_files(
    spark, tmp_path
):
    def merge_by_id(target_df, updates_df):
        return target_df.join(updates_df, "id", "left_anti").unionByName(updates_df)

    df = spark.range(6).withColumn("value", F.lit(0))
    UpsertTable(spark, str(tmp_path), df.schema, F.col("id") % 3).initialize(df)
    initial_files = data_files(tmp_path)
    table = UpsertTable(spark, str(tmp_path), df.schema, F.col("id") % 3)
    table.initialize(df.limit(0))
    for value in range(1, 5):
        table.upsert(spark.range(1).withColumn("value", F.lit(value)), merge_by_id)
    assert dict(table.read().collect()) == {0: 4, **dict.fromkeys(range(1, 6), 0)}
    assert set(initial_files) <= set(data_files(tmp_path))
    assert len(data_files(tmp_path)) == len(initial_files) + 2


def test_backfill_is_idempotent(spark, awkward_dir, tmp_path):
    def backfill():
        stats_df = storage.backfill_minute_stats(spark, awkward_dir, str(tmp_path))
        return collect_rows(stats_df.drop("origin"))

    assert_same_rows(backfill(), backfill())


def assert_sorted_files(rows: list[dict], expected_rows: list[dict]) -> Counter:
    rows = sorted(rows, key=lambda row: (row["file_no"], row["row_no"]))
    row_counts = Counter(row["file_no"] for row in rows)
    positions = [
        (file, row)
        for file in range(1, len(row_counts) + 1)
        for row in range(1, row_counts[file] + 1)
    ]
    assert [(row.pop("file_no"), row.pop("row_no")) for row in rows] == positions
    sort_keys = [
        (row["event_time"], row["category"] is not None, row["category"])
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)
    assert_same_rows(rows, expected_rows)
    return row_counts


def test_sorted_write(spark, data_dir):
    rows = collect_rows(storage.sorted_write(spark, data_dir))
    assert_sorted_files(rows, read_table_rows(data_dir, "minute_store"))


def test_duplicate_rows_are_distributed_across_sorted_files(
    spark, awkward_dir, tmp_path
):
    df = read_table(spark, awkward_dir, "minute_store")
    path = f"{tmp_path}/sorted"
    write_sorted(df, ["event_time", "category"], path, files=20)
    source_rows = read_table_rows(awkward_dir, "minute_store")
    row_counts = assert_sorted_files(
        collect_rows(read_with_positions(spark, path, df.schema)), source_rows
    )
    assert (
        max(row_counts.values())
        < max(Counter(row["line_id"] for row in source_rows).values()) / 2
    )
    for file in data_files(path):
        assert pq.read_metadata(file).row_group(0).column(1).statistics.has_min_max


def test_insert_tuples_are_escaped(spark, data_dir, tmp_path):
    def to_sql_literal(value):
        if isinstance(value, datetime):
            value = str(value.replace(microsecond=0))
        if isinstance(value, str):
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        return "NULL" if value is None else str(value)

    rendered = index_by(
        "row_id",
        collect_rows(storage.render_inserts(spark, data_dir, f"{tmp_path}/sql")),
    )
    anomalies = run_sql(data_dir, load_equivalent_sql("cleaned_anomalies")).to_pylist()
    assert {key: row["tuple_text"] for key, row in rendered.items()} == {
        row[
            "row_id"
        ]: f"({', '.join(to_sql_literal(row[name]) for name in ANOMALIES.columns)})"
        for row in anomalies
    }
    dump = "".join(path.read_bytes().decode() for path in data_files(tmp_path))
    columns = "`timestamp`, `anomaly_type`, `product_name`, `price`, `category`"
    statement_ids = {row["statement_id"] for row in rendered.values()}
    assert dump.count(f"INSERT INTO anomalies ({columns}) VALUES (") == len(
        statement_ids
    )
    assert all(row["tuple_text"] in dump for row in rendered.values())


def test_insert_statements_contain_each_tuple_once_and_respect_row_limit(
    spark, tmp_path
):
    df = spark.range(500).selectExpr("id * 1000003 AS row_id", "id AS n")
    statements = defaultdict(list)
    for row in collect_rows(
        write_inserts(df, "t", f"{tmp_path}/sql", rows_per_statement=7)
    ):
        statements[row["statement_id"]].append(row["tuple_text"])
    lines = [
        line for path in data_files(tmp_path) for line in path.read_text().splitlines()
    ]
    written_tuples = [re.findall(r"\(\d+\)", line) for line in lines]
    assert sorted(map(sorted, written_tuples)) == sorted(
        map(sorted, statements.values())
    )
    assert max(map(len, written_tuples)) == 7 and sum(map(len, written_tuples)) == 500


def test_strict_load_preserves_rejected_row_values(spark, awkward_dir, tmp_path):
    storage.sink_row_fallback(spark, awkward_dir, f"{tmp_path}/strict")
    anomalies = index_by(
        "row_id",
        run_sql(awkward_dir, load_equivalent_sql("cleaned_anomalies")).to_pylist(),
    )
    rejects = collect_rows(spark.read.parquet(f"{tmp_path}/strict/output=rejects"))
    assert {row["refused_column"] for row in rejects} == {
        "timestamp",
        "product_name",
        "category",
    }
    for row in rejects:
        for name in ("anomaly_type", "product_name", "price", "category"):
            assert row[name] == anomalies[row["row_id"]][name]


def test_fallback_isolates_rejected_rows_without_losing_valid_rows(spark):
    target = {}

    def write(df, commit_id):
        target[commit_id] = [row.id for row in df.collect()]
        if max(target[commit_id]) >= 300:
            raise OverflowError("out of order")
        if any(row_id % 97 == 0 for row_id in target[commit_id]):
            raise RowsRejectedError("refused")

    def rollback(commit_id):
        target.pop(commit_id, None)

    rejected_df = write_with_fallback(spark.range(300), "1", write, rollback)
    assert dict(rejected_df.collect()) == dict.fromkeys(range(0, 300, 97), "refused")
    assert sorted(sum(target.values(), [])) == [n for n in range(300) if n % 97]
    with pytest.raises(OverflowError):
        write_with_fallback(spark.range(301), "2", write, rollback)
