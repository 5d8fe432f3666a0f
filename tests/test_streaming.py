"""Tests for streaming queries across multiple micro-batches and restarts."""

import json
import shutil
import threading
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from offermill.operators.deliveries import compute_delivery_stats
from offermill.plans import load_equivalent_sql, generation, streams
from offermill.producer import LogPaths
from offermill.schemas import ANOMALIES, RESULT_TABLES, TableSpec
from offermill.session import use_default_settings
from offermill.sinks.stores import ParquetStore
from offermill.sources.replay import StreamReplay
from offermill.sources.slots import stream_slots
from offermill.sources.tables import read_table, stream_table
from offermill.sources.topics import FolderTopic
from offermill.streaming import analytics, runner, transforms
from offermill.streaming.generation import SlotPublisher, start_generator_stream
from offermill.streaming.landing import LandingTable
from offermill.streaming.lateness import LatenessReport
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    index_by,
    data_files,
    collect_rows,
    run_sql,
    read_table_rows,
)


class IncrementalMessageSource:
    """A ``topic_messages`` table that grows by one file at a time."""

    def __init__(self, folder, schema_dir: str):
        self.data_dir = str(folder)
        self.output = f"{folder}/output"
        self._schema = pq.read_schema(f"{schema_dir}/topic_messages.parquet")
        self._folder = folder / "topic_messages.parquet"
        self._folder.mkdir()
        self._sent = 0

    def send(self, *offers: dict) -> None:
        messages = [
            {
                "message_id": self._sent + index,
                "msg_value": json.dumps(offer).encode(),
                "broker_ts": datetime.fromisoformat(
                    offer.get("arrival", offer["timestamp"])
                ),
            }
            for index, offer in enumerate(offers)
        ]
        self._sent += len(offers)
        table = pa.Table.from_pylist(messages, self._schema)
        pq.write_table(table, self._folder / f"{self._sent}.parquet")


@pytest.fixture
def inbox(tmp_path, small_dir):
    return IncrementalMessageSource(tmp_path, small_dir)


def offer(time_of_day: str, **fields) -> dict:
    return {
        "timestamp": f"2025-03-10T{time_of_day}",
        "data_quality": "normal",
        "price_rub": 1,
        **fields,
    }


def delete_last_commit(checkpoint_dir) -> None:
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(path.name)
        for path in (checkpoint_dir / "commits").iterdir()
        if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


def test_minute_windows_survive_restarts_and_drop_late_offers(spark, inbox, tmp_path):
    def run_minute_stats():
        rows = collect_rows(
            streams.stream_minute_stats(spark, inbox.data_dir, inbox.output)
        )
        return sorted(
            (f"{row['event_time']:%H:%M}", row["transactions"]) for row in rows
        )

    future_offer = {
        "timestamp": "2035-01-01T00:00:00",
        "data_quality": "future_timestamp",
    }
    inbox.send(offer("10:00:10"), offer("10:01:00"), offer("10:06:00"), future_offer)
    assert run_minute_stats() == [("10:00", 1)]
    delete_last_commit(tmp_path / "output" / "checkpoints" / "minute_stats")
    inbox.send(offer("10:00:20"), offer("10:01:59"), offer("10:07:00"))
    assert run_minute_stats() == run_minute_stats() == [("10:00", 1), ("10:01", 2)]


def test_open_hourly_window_survives_restart(spark, inbox, tmp_path):
    def run_hourly_trends():
        rows = collect_rows(
            streams.stream_hourly_trends(spark, inbox.data_dir, inbox.output)
        )
        return [
            (row["hour"], row["total_revenue"], row["unique_sessions"]) for row in rows
        ]

    inbox.send(offer("10:10:00", session_id="a"), offer("10:20:00", session_id="b"))
    assert run_hourly_trends() == []
    delete_last_commit(tmp_path / "output" / "checkpoints" / "hourly_trends")
    inbox.send(offer("10:30:00", session_id="a", price_rub=5), offer("13:00:00"))
    assert run_hourly_trends() == run_hourly_trends() == [(10, 7, 2)]


def test_alert_includes_pre_restart_messages_and_is_emitted_once(
    spark, inbox, tmp_path
):
    def run_alerts():
        rows = collect_rows(
            streams.stream_anomaly_rate_alerts(spark, inbox.data_dir, inbox.output)
        )
        return sorted(
            (row["window_end"].minute, row["messages"], row["bad_share"])
            for row in rows
        )

    inbox.send(*[offer("10:00:30")] * 13)
    assert run_alerts() == []
    inbox.send(*[offer("10:01:30", data_quality="odd")] * 7, offer("10:20:00"))
    assert run_alerts() == [(minute, 20, 0.35) for minute in (2, 3, 4, 5)]
    delete_last_commit(tmp_path / "output" / "checkpoint")
    assert len(run_alerts()) == 4


def test_batches_from_new_checkpoint_are_not_skipped_as_replays(spark, inbox, tmp_path):
    inbox.send(offer("10:00:00", data_quality="odd"))
    assert streams.stream_anomaly_feed(spark, inbox.data_dir, inbox.output).count() == 1
    shutil.rmtree(tmp_path / "output" / "checkpoints")
    assert streams.stream_anomaly_feed(spark, inbox.data_dir, inbox.output).count() == 2


def test_offers_are_deduplicated_across_restarts(spark, inbox, tmp_path):
    def run_deduplication():
        rows = collect_rows(
            streams.stream_dedupe_offers(spark, inbox.data_dir, inbox.output)
        )
        return sorted(row["stock"] for row in rows)

    first, second, third = (offer("10:00:00", stock=stock) for stock in (1, 2, 3))
    inbox.send(first, first)
    assert run_deduplication() == [1]
    inbox.send(first, second)
    assert run_deduplication() == [1, 2]
    delete_last_commit(tmp_path / "output" / "checkpoint")
    inbox.send(second, third, {**first, "note": "undeclared"})
    assert run_deduplication() == [1, 2, 3]


def test_duplicates_join_to_originals_across_restarts(spark, inbox):
    def run_duplicate_join():
        rows = collect_rows(
            streams.stream_duplicate_origins(spark, inbox.data_dir, inbox.output)
        )
        return sorted((row["record_id"], row["lag_seconds"]) for row in rows)

    def make_duplicate(time_of_day, record_id):
        return offer(
            time_of_day, record_id=f"{record_id}_dup", data_quality="duplicate"
        )

    inbox.send(offer("10:08:00", record_id="a"), make_duplicate("10:09:00", "b"))
    assert run_duplicate_join() == []
    inbox.send(
        make_duplicate("10:13:00", "a"),
        make_duplicate("10:13:01", "a"),
        offer("10:11:00", record_id="b"),
    )
    assert run_duplicate_join() == [("a", 300.0), ("b", -120.0)]


def test_hot_key_is_salted_and_salt_count_survives_restart(spark, inbox):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 8)
    inbox.send(*[offer("10:00:00", record_id="hot")] * 400)
    streams.stream_duplicate_origins(session, inbox.data_dir, inbox.output, lanes=32)
    inbox.send(offer("10:00:01", record_id="hot_dup", data_quality="duplicate"))
    pairs_df = streams.stream_duplicate_origins(
        session, inbox.data_dir, inbox.output, lanes=2
    )
    assert sorted(row["original_message_id"] for row in collect_rows(pairs_df)) == list(
        range(400)
    )
    rows_per_task = [
        pq.read_metadata(file).num_rows for file in data_files(f"{inbox.output}/table")
    ]
    assert sum(count > 0 for count in rows_per_task) > 4


def test_older_offer_never_overwrites_newer_offer(spark, inbox):
    def get_latest_price():
        (row,) = collect_rows(
            streams.stream_latest_offers(spark, inbox.data_dir, inbox.output)
        )
        return row["price_rub"]

    def make_listing(time_of_day, price_rub):
        return offer(time_of_day, product_id="p", marketplace="", price_rub=price_rub)

    inbox.send(make_listing("10:00:00", 5))
    assert get_latest_price() == 5
    inbox.send(make_listing("10:00:00", None))
    assert get_latest_price() is None
    inbox.send(make_listing("09:00:00", 6))
    assert get_latest_price() is None
    inbox.send(make_listing("11:00:00", 7))
    assert get_latest_price() == 7


@pytest.mark.parametrize(
    "transform, mode",
    [
        (transforms.minute_stats, "append"),
        (transforms.hourly_trends, "append"),
        (transforms.anomaly_rate_alerts, "append"),
        (transforms.deduplicate_offers, "update"),
        (transforms.join_duplicates_to_originals, "append"),
    ],
)
def test_state_older_than_watermark_is_evicted(
    spark, typical_dir, tmp_path, transform, mode
):
    result_df = transform(stream_table(spark, typical_dir, "topic_messages"))
    query = runner.start(result_df, lambda df, _: df.count(), str(tmp_path), mode=mode)
    runner.await_all(query)
    before_eviction, after_eviction = runner.get_batch_reports(query)
    assert after_eviction.state_rows < before_eviction.state_rows / 10


def test_hourly_trends_are_exact_except_for_approximate_session_count(spark, data_dir):
    expected_sql = f"""
        SELECT timestamp::DATE AS date, hour(timestamp) AS hour,
               regexp_replace(m.category, '[^\\t-\\r -~А-яЁё]', '', 'g') AS category,
               coalesce(avg(price_rub), 0) AS avg_price,
               coalesce(sum(price_rub), 0)::DOUBLE AS total_revenue,
               count(*) AS transactions_count, count(DISTINCT session_id) AS unique_sessions
        FROM ({load_equivalent_sql("counted_messages")}) m
        WHERE date_trunc('hour', timestamp) + INTERVAL 3 HOURS <= newest
        GROUP BY date, hour, m.category"""
    trends_df = streams.stream_hourly_trends(spark, data_dir)
    exact_columns_sql = f"SELECT * EXCLUDE (unique_sessions) FROM ({expected_sql})"
    assert_matches_sql(trends_df.drop("unique_sessions"), data_dir, exact_columns_sql)

    def get_session_counts(rows):
        masked_columns = {"avg_price": None, "unique_sessions": None}
        keyed_counts = [
            (repr(row | masked_columns), row["unique_sessions"]) for row in rows
        ]
        return [count for _, count in sorted(keyed_counts)]

    exact_counts = get_session_counts(run_sql(data_dir, expected_sql).to_pylist())
    for estimate, exact in zip(
        get_session_counts(collect_rows(trends_df)), exact_counts
    ):
        assert abs(estimate - exact) <= max(3, exact / 4)


def test_late_data_reports_each_micro_batch(spark, typical_dir, tmp_path):
    minute_stats = collect_rows(
        streams.stream_late_data(spark, typical_dir, str(tmp_path))
    )
    reports = index_by(
        "batch", collect_rows(LatenessReport(spark, f"{tmp_path}/progress", 5).read())
    )
    batch_sizes_sql = """
        SELECT count(*) FROM topic_messages
        GROUP BY epoch_us(broker_ts) // 21600000000 ORDER BY min(broker_ts)"""
    batch_sizes = run_sql(typical_dir, batch_sizes_sql).column(0).to_pylist()
    assert [reports[batch]["input_rows"] for batch in sorted(reports)] == [
        *batch_sizes,
        0,
    ]
    watermarks = [reports[batch]["watermark"] for batch in sorted(reports)]
    assert watermarks == [None, *sorted(set(watermarks[1:]))]
    closed_window_offers_sql = f"""
        SELECT count(*) FROM ({load_equivalent_sql("counted_messages")})
        WHERE date_trunc('minute', timestamp) + INTERVAL 6 MINUTES <= newest"""
    (offer_count,) = (
        run_sql(typical_dir, closed_window_offers_sql).column(0).to_pylist()
    )
    dropped_count = sum(report["late_drops"] for report in reports.values())
    assert (
        dropped_count
        == offer_count - sum(row["transactions"] for row in minute_stats)
        > 0
    )


def test_late_offers_are_counted_per_batch_across_many_batches_and_a_crash(
    spark, inbox, monkeypatch
):
    batch_times = [
        datetime(2025, 3, 1) + timedelta(hours=6 * batch) for batch in range(110)
    ]
    late_counts = [batch % 4 if batch > 1 else 0 for batch in range(110)]
    offers = [offer("", timestamp=time.isoformat()) for time in batch_times]
    for time, count in zip(batch_times, late_counts):
        offers += [
            offer("", timestamp="2025-02-01T00:00:00", arrival=time.isoformat())
        ] * count
    inbox.send(*offers)
    original_add = LatenessReport.add
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", 1_000)

    def fail_mid_stream(report, batch_id, parsed_df):
        if batch_id == 50:
            raise OSError("power cut")
        original_add(report, batch_id, parsed_df)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(LatenessReport, "add", fail_mid_stream)
        streams.stream_late_data(session, inbox.data_dir, inbox.output)
    assert (
        streams.stream_late_data(session, inbox.data_dir, inbox.output).count() == 109
    )
    reports = collect_rows(
        LatenessReport(spark, f"{inbox.output}/progress", 5).read().orderBy("batch")
    )
    assert [report["late_drops"] for report in reports] == [*late_counts, 0]
    assert [report["watermark"] for report in reports[1:]] == [
        t - timedelta(minutes=5) for t in batch_times
    ]


def test_fan_out_prints_minute_stats_and_restart_is_idempotent(spark, inbox, capsys):
    long_name = "a category with a name of more than twenty characters"
    anomaly = offer("10:00:00", data_quality="")
    inbox.send(offer("07:00:00", category=long_name), offer("10:00:00"), anomaly)
    first_run = collect_rows(
        streams.stream_fan_out(spark, inbox.data_dir, inbox.output)
    )
    assert [row["row_count"] for row in first_run] == [1, 1, 1]
    assert long_name in capsys.readouterr().out
    assert (
        collect_rows(streams.stream_fan_out(spark, inbox.data_dir, inbox.output))
        == first_run
    )
    assert long_name not in capsys.readouterr().out
    inbox.send(anomaly)
    third_run = collect_rows(
        streams.stream_fan_out(spark, inbox.data_dir, inbox.output)
    )
    assert [row["row_count"] for row in third_run] == [1, 1, 2]
    assert not data_files(f"{inbox.output}/landed")


def test_console_sink_retains_every_closed_minute_window(spark, small_dir, capsys):
    expected_sql = f"""
        FROM ({load_equivalent_sql("topic_minute_stats")})
        WHERE event_time IN (SELECT event_time FROM ({load_equivalent_sql("stream_minute_stats")}))"""
    stats_df = streams.sink_console(spark, small_dir)
    assert_matches_sql(stats_df, small_dir, expected_sql)
    assert capsys.readouterr().out.count("|2025-03-") == stats_df.count() > 100
    analytics.print_minutes(stats_df, runner.BatchContext(0, "limited"), limit=7)
    assert capsys.readouterr().out.count("|2025-03-") == 7


def test_single_sink_failure_stops_all_live_queries(spark, small_dir, tmp_path):
    class DiskFullStore(ParquetStore):
        def append(self, table, df, commit_id):
            if table is ANOMALIES:
                raise OSError("no space left")
            return super().append(table, df, commit_id)

    messages_df = stream_table(spark, small_dir, "topic_messages")
    store = DiskFullStore(spark, f"{tmp_path}/store")
    with pytest.raises(StreamingQueryException, match="no space left"):
        analytics.run_analytics(
            messages_df, store, f"{tmp_path}/checkpoints", live=True
        )
    assert not spark.streams.active


def test_live_queries_can_read_from_landing_table(spark, small_dir, tmp_path):
    messages_df = stream_table(spark, small_dir, "topic_messages")
    store = ParquetStore(spark, f"{tmp_path}/store")
    intervals = dict.fromkeys(
        analytics.LIVE_TRIGGER_INTERVALS, runner.IMMEDIATE_TRIGGER
    )
    checkpoint_dir = f"{tmp_path}/checkpoints"
    landing = LandingTable(spark, f"{tmp_path}/landed")
    queries = analytics.start_analytics(
        messages_df, store, checkpoint_dir, intervals, landing=landing
    )
    runner.process_available_and_stop(*queries)
    expected_sql = load_equivalent_sql("stream_fan_out")
    assert_matches_sql(analytics.summarize_store(store), small_dir, expected_sql)


def test_landing_batches_are_deleted_once_consumed_by_all_queries(
    spark, inbox, tmp_path
):
    def start_queries():
        messages_df = stream_table(spark, inbox.data_dir, "topic_messages")
        intervals = dict.fromkeys(
            analytics.LIVE_TRIGGER_INTERVALS, runner.IMMEDIATE_TRIGGER
        )
        landing = LandingTable(spark, f"{tmp_path}/landed")
        extra_args = intervals, [ANOMALIES.name, analytics.CONSOLE], landing
        return analytics.start_analytics(
            messages_df, store, f"{tmp_path}/checkpoints", *extra_args
        )

    store = ParquetStore(spark, f"{tmp_path}/store")
    with runner.stop_on_exit(queries := start_queries()):
        for _ in range(4):
            inbox.send(offer("10:00:00", data_quality="odd"))
            for query in queries:
                query.processAllAvailable()
    assert sorted(int(path.name[:12]) for path in (tmp_path / "landed").iterdir()) == [
        3
    ]
    inbox.send(offer("10:00:00", data_quality="odd"))
    runner.process_available_and_stop(*start_queries())
    assert store.read(ANOMALIES).count() == 5


@pytest.mark.parametrize(
    "settings, complaint",
    [
        ({"kafka.servers": "broker.invalid"}, "named store"),
        ({"jbdc.url": "x"}, "unknown setting"),
    ],
)
def test_service_fails_fast_on_invalid_config(
    spark, small_dir, tmp_path, settings, complaint
):
    spark_conf = {f"spark.offermill.{name}": value for name, value in settings.items()}
    with use_default_settings(spark, spark_conf), pytest.raises(
        ValueError, match=complaint
    ):
        streams.stream_live_to_store(spark, small_dir, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_no_query_starts_if_table_setup_fails(spark, small_dir, tmp_path):
    store = ParquetStore(spark, f"{tmp_path}/store")
    store.set_up([TableSpec(RESULT_TABLES[-1].name, {"other": "int"}, ("other",))])
    messages_df = stream_table(spark, small_dir, "topic_messages")
    with pytest.raises(RuntimeError):
        analytics.run_analytics(messages_df, store, f"{tmp_path}/c")
    assert not (tmp_path / "c").exists()


def test_service_writes_to_external_database(spark, small_dir, jdbc_url):
    with use_default_settings(spark, {"spark.offermill.jdbc.url": jdbc_url}):
        summary_df = streams.stream_live_to_store(spark, small_dir)
    assert_matches_sql(summary_df, small_dir, load_equivalent_sql("stream_fan_out"))
    assert spark.read.jdbc(jdbc_url, "minute_stats").count() > 0


def test_streaming_producer_matches_batch_producer(spark, data_dir):
    batch_df = (
        generation.generate_and_publish(spark, data_dir)
        .filter("published")
        .drop("published")
    )
    streamed_df = generation.stream_generate_offers(spark, data_dir).drop("clock")
    assert_same_rows(collect_rows(streamed_df), collect_rows(batch_df))


def test_micro_batches_spanning_multiple_buckets_match_batch_output(
    spark, typical_dir, monkeypatch
):
    monkeypatch.setattr("offermill.streaming.generation._COUNTERS_PER_BUCKET", 64)
    streamed_df = generation.stream_generate_offers(spark, typical_dir, batches=2).drop(
        "clock"
    )
    batch_df = generation.generate_and_publish(spark, typical_dir).filter("published")
    assert_same_rows(
        collect_rows(streamed_df), collect_rows(batch_df.select(*streamed_df.columns))
    )


def test_duplicate_fault_copies_offer_generated_before_crash(
    spark, small_dir, tmp_path
):
    expected = index_by(
        "counter", collect_rows(generation.generate_and_publish(spark, small_dir))
    )
    duplicate_counter = min(
        counter for counter, row in expected.items() if row["fault"] == "duplicate"
    )
    batch_key = F.signum(F.col("counter") - duplicate_counter).cast("int")
    replay = StreamReplay(
        read_table(spark, small_dir, "offer_slots"), batch_key, f"{tmp_path}/slots"
    )
    generator = generation.load_generator(spark, small_dir)
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    for num_batches in (1, 2, 3):
        replay.release(num_batches)
        runner.await_all(
            start_generator_stream(replay.stream(), generator, topic, f"{tmp_path}/c")
        )
        delete_last_commit(tmp_path / "c")
    messages = index_by("counter", collect_rows(topic.read()))
    payloads = {counter: row["msg_value"] for counter, row in messages.items()}
    assert payloads == {
        counter: row["msg_value"]
        for counter, row in expected.items()
        if row["published"]
    }


def test_every_send_is_logged_with_running_totals(spark, data_dir):
    entries = collect_rows(
        generation.stream_delivery_log(spark, data_dir).orderBy("counter")
    )
    messages = index_by(
        "counter", collect_rows(generation.generate_and_publish(spark, data_dir))
    )
    slots = index_by("counter", read_table_rows(data_dir, "offer_slots"))
    assert [entry["counter"] for entry in entries] == sorted(
        n for n in slots if n % 1000
    )
    outcomes = Counter()
    first_sent_at = datetime.max
    last_sent_at = datetime.min
    for entry in entries:
        sent_at = slots[entry["counter"]]["clock"]
        message = messages[entry["counter"]]
        ok = sent_at.minute > 0
        is_json = message["fault"] not in ("malformed_json", "binary_garbage")
        outcomes[ok] += 1
        first_sent_at = min(first_sent_at, sent_at)
        last_sent_at = max(last_sent_at, sent_at)
        elapsed = (last_sent_at - first_sent_at).total_seconds()
        assert (entry.pop("error_text") is None) == ok
        assert entry == {
            "counter": entry["counter"],
            "run_id": 1,
            "record_id": (
                json.loads(message["msg_value"]).get("record_id") if is_json else None
            ),
            "routing_key": message["msg_key"],
            "sent_at": sent_at,
            "ok": ok,
            "received": int(ok),
            "total_sent": outcomes[True],
            "total_failed": outcomes[False],
            "elapsed_seconds": pytest.approx(elapsed),
            "per_second": pytest.approx(outcomes[True] / elapsed if elapsed else 0),
        }


def test_totals_survive_crashes_and_match_delivery_log(spark, small_dir, tmp_path):
    slots_df = read_table(spark, small_dir, "offer_slots")
    replay = StreamReplay(
        slots_df, (F.col("counter") > 200).cast("int"), f"{tmp_path}/slots"
    )
    topic = FolderTopic(spark, f"{tmp_path}/topic", refuses=F.col("counter") % 7 == 0)
    generator = generation.load_generator(spark, small_dir)
    logs = LogPaths(None, f"{tmp_path}/log")
    for num_batches in (1, 2):
        replay.release(num_batches)
        publisher = SlotPublisher(spark, generator, topic, f"{tmp_path}/c", logs)
        runner.await_all(runner.start(replay.stream(), publisher, f"{tmp_path}/c"))
        delete_last_commit(tmp_path / "c")
    (run_stats,) = collect_rows(compute_delivery_stats(logs.read_deliveries(spark)))
    for metric in ("sent", "failed", "elapsed_seconds", "per_second"):
        assert getattr(publisher.totals, metric) == run_stats[metric] > 0
    assert topic.read().count() == run_stats["sent"]
    assert (
        logs.read_deliveries(spark).count()
        == slots_df.filter("counter % 1000 != 0").count()
    )


def test_unbounded_slot_stream_counts_from_one(spark, tmp_path):
    counters = Counter()
    rows_received = threading.Event()

    def record_counters(slots_df, batch):
        counters.update(row["counter"] for row in slots_df.collect())
        if counters:
            rows_received.set()

    query = runner.start(
        stream_slots(spark, 10),
        record_counters,
        str(tmp_path),
        every=runner.IMMEDIATE_TRIGGER,
    )
    with runner.stop_on_exit([query]):
        assert rows_received.wait(timeout=60)
    assert counters == Counter(range(1, len(counters) + 1))
