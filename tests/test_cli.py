"""End-to-end tests for the CLI commands."""

from pathlib import Path

import pytest

from offermill.cli import main
from offermill.operators.deliveries import compute_delivery_stats
from offermill.operators.reconciliation import reconcile_deliveries
from offermill.plans import discover_jobs
from offermill.producer import LogPaths
from offermill.sources.topics import FolderTopic
from tests.helpers import data_files, read_file_lines


def test_list_describes_every_job(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_jobs().keys()


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"| `{name}` |" not in readme] == []


def test_run_saves_result(spark, small_dir, tmp_path):
    main(["run", "heavy_keys", small_dir, "--save", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3
    with pytest.raises(SystemExit, match="writes nothing"):
        main(["run", "heavy_keys", small_dir, "--output", str(tmp_path)])


def test_produce_consume_round_trip(spark, tmp_path):
    topic_arg = f"--topic={tmp_path}/topic"
    fault_log = f"{tmp_path}/log"
    main(
        [
            "produce",
            topic_arg,
            "--count=1500",
            "--per-second=1",
            f"--fault-log={fault_log}",
        ]
    )
    store_args = [
        f"--store={tmp_path}/store",
        "--database=consumed",
        f"--checkpoint={tmp_path}/c",
    ]
    main(["consume", topic_arg, *store_args, "--once"])
    labelled_filter = (
        "type NOT IN ('data_gap', 'malformed_json', 'binary_garbage', 'empty_record')"
    )
    injected_counts = (
        spark.read.json(f"{fault_log}/*")
        .filter(labelled_filter)
        .groupBy("type")
        .count()
    )
    detected_counts = spark.table("consumed.anomalies").groupBy("anomaly_type").count()
    assert dict(detected_counts.collect()) == dict(injected_counts.collect()) != {}
    assert not spark.table("consumed.minute_stats").isEmpty()
    main(["maintain", f"{tmp_path}/store", "--database=consumed"])
    assert spark.table("consumed.anomalies").count() == sum(
        dict(injected_counts.collect()).values()
    )


def test_monitoring_jobs_read_producer_delivery_log(spark, tmp_path, capsys):
    options = [
        "--count=1001",
        "--per-second=10",
        f"--delivery-log={tmp_path}/log",
        "--run-id=7",
    ]
    main(["produce", f"--topic={tmp_path}/topic", *options])
    assert (
        "1001 sent and 0 failed in 100.1 s, 10.0 per second" in capsys.readouterr().out
    )
    delivery_log = LogPaths(deliveries=f"{tmp_path}/log").read_deliveries(spark)
    stats = compute_delivery_stats(delivery_log).select(
        "run_id", "sent", "failed", "elapsed_seconds"
    )
    assert [tuple(run) for run in stats.collect()] == [(7, 1001, 0, 100.1)]
    messages = FolderTopic(spark, f"{tmp_path}/topic").read()
    assert reconcile_deliveries(delivery_log, messages).isEmpty()
    assert (
        reconcile_deliveries(delivery_log, messages.filter("counter > 5"))
        .first()
        .finding
        == "lost"
    )


def test_export_load_round_trip(spark, small_dir, tmp_path, capsys):
    options = ["--count=1001", "--fault-rate=0", "--formats", "jsonl", "json"]
    main(["export", str(tmp_path), f"--tables={small_dir}", *options])
    assert capsys.readouterr().out.count("1001 written, 0 skipped") == 2
    assert (
        sum(len(read_file_lines(path)) for path in data_files(tmp_path / "json")) == 2
    )
    main(["load", f"{tmp_path}/jsonl", f"{tmp_path}/table"])
    assert spark.read.parquet(f"{tmp_path}/table/output=loaded").count() == 1001
