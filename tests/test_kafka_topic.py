"""Test how KafkaTopic calls its connector, using a stub data source that needs no broker."""

import json

import pytest
from pyspark.sql import datasource
from pyspark.sql import functions as F

from offermill import cli
from offermill.plans.streams import stream_live_to_store
from offermill.session import use_default_settings
from offermill.sources.topics import KafkaTopic
from offermill.streaming import analytics, runner
from offermill.streaming.runner import drain_to_table
from tests.helpers import create_df, collect_rows


@pytest.fixture(scope="module")
def topic_type(spark):
    class Reader(datasource.SimpleDataSourceStreamReader):
        """Yields one message whose value is the reader's options encoded as JSON."""

        def __init__(self, options):
            self.message = (b"key", json.dumps(options).encode(), 2, 5, None)

        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            return iter([self.message][start["read"] :]), {"read": 1}

    class Writer(datasource.DataSourceWriter):
        """Appends each row and the writer's options to the file named by the ``notes`` option."""

        def __init__(self, options):
            self.options = options

        def write(self, rows):
            with open(self.options["notes"], "a") as capture_file:
                for row in rows:
                    hex_values = {
                        name: value.hex() for name, value in row.asDict().items()
                    }
                    capture_file.write(json.dumps(self.options | hex_values))
            return datasource.WriterCommitMessage()

    class Connector(datasource.DataSource):
        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def simpleStreamReader(self, schema):
            return Reader(dict(self.options))

        def writer(self, schema, overwrite):
            return Writer(dict(self.options))

    class StubKafkaTopic(KafkaTopic):
        connector = Connector.name()

    spark.dataSource.register(Connector)
    return StubKafkaTopic


def test_stream_subscribes_with_configured_options(spark, topic_type, tmp_path):
    topic = topic_type(
        spark, "broker.invalid:9092", "offers", {"maxOffsetsPerTrigger": "9"}
    )
    (message,) = collect_rows(drain_to_table(topic.stream(), str(tmp_path)))
    assert (message["message_id"], message["msg_key"]) == (2 * 2**48 + 5, b"key")
    assert json.loads(message["msg_value"]) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "offers",
        "startingoffsets": "latest",
        "maxoffsetspertrigger": "9",
    }


def test_publishing_sends_only_key_and_value(spark, topic_type, tmp_path):
    capture_path = tmp_path / "notes.json"
    schema = "counter bigint, msg_key binary, msg_value binary, fault string"
    topic = topic_type(
        spark, "broker.invalid:9092", "offers", {"notes": str(capture_path)}
    )
    assert topic.publish(
        create_df(spark, [(1, b"\x01", b"\xff", "normal")], schema), "commit"
    )
    assert json.loads(capture_path.read_text()) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "topic": "offers",
        "notes": str(capture_path),
        "key": "01",
        "value": "ff",
    }


def test_oversized_message_does_not_fail_other_messages(spark, topic_type, tmp_path):
    options = {"notes": str(tmp_path / "notes.json"), "kafka.max.request.size": "200"}
    rows = [(1, b"k", b"small"), (2, b"k", bytes(200))]
    messages = create_df(
        spark, rows, "counter bigint, msg_key binary, msg_value binary"
    )
    topic = topic_type(spark, "broker.invalid:9092", "offers", options)
    result = topic.send(messages, "commit", F.count("error_text").alias("failed"))
    assert result.figures == {"failed": 1}
    assert json.loads((tmp_path / "notes.json").read_text())["value"] == b"small".hex()


def test_service_forwards_kafka_options_to_connector(
    spark, topic_type, tmp_path, monkeypatch
):
    """The stub echoes its options as a message, so ``data_quality`` is stored as an anomaly."""
    monkeypatch.setattr(KafkaTopic, "connector", topic_type.connector)
    monkeypatch.setattr(runner, "await_all", runner.process_available_and_stop)
    for output in analytics.LIVE_TRIGGER_INTERVALS:
        monkeypatch.setitem(
            analytics.LIVE_TRIGGER_INTERVALS, output, runner.IMMEDIATE_TRIGGER
        )
    settings = {
        "spark.offermill.kafka.servers": "broker.invalid:9092",
        "spark.offermill.kafka.option.data_quality": "passed on",
        "spark.offermill.store.path": f"{tmp_path}/store",
        "spark.offermill.store.database": "served",
    }
    with use_default_settings(spark, settings):
        with pytest.raises(ValueError, match="output folder"):
            stream_live_to_store(spark, "unused")
        stream_live_to_store(spark, "unused", f"{tmp_path}/output")
    assert [row.anomaly_type for row in spark.table("served.anomalies").collect()] == [
        "passed on"
    ]


def test_consume_once_starts_at_earliest_offset(
    spark, topic_type, tmp_path, monkeypatch
):
    captured_streams = []
    monkeypatch.setattr(KafkaTopic, "connector", topic_type.connector)
    monkeypatch.setattr(
        cli,
        "run_analytics",
        lambda messages, *_, **__: captured_streams.append(messages),
    )
    location_args = [
        "--bootstrap=broker.invalid",
        "--topic=t",
        f"--store={tmp_path}",
        "--checkpoint=c",
    ]
    cli.main(["consume", *location_args, "--once", "--kafka-option=minPartitions=64"])
    (message,) = collect_rows(
        drain_to_table(captured_streams[0], f"{tmp_path}/drained")
    )
    options = json.loads(message["msg_value"])
    assert (options["startingoffsets"], options["minpartitions"]) == ("earliest", "64")
