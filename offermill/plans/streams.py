"""Jobs that consume the topic as a stream.

Each job processes the available messages and returns what it has stored. When rerun with the same
``output``, it resumes from its checkpoint and reads only new files.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.functions.times import DAY, HOUR, periods_since_epoch
from offermill.operators.cleaning import fill_numeric_nulls
from offermill.operators.parsing import parse_offers
from offermill.schemas import (
    ANOMALIES,
    HOURLY_TRENDS,
    MINUTE_STATS,
    OFFER_FIELDS,
    TableSpec,
)
from offermill.sinks.appends import AppendTable
from offermill.sinks.layers import MergeOnReadTable
from offermill.sinks.stores import ParquetStore
from offermill.sources.replay import StreamReplay, stream_in_batches
from offermill.sources.tables import read_table, stream_table
from offermill.streaming import analytics, runner, transforms
from offermill.streaming.landing import LandingTable
from offermill.streaming.lateness import LatenessReport
from offermill.streaming.service import ServiceSettings
from offermill.workspace import cached, new_scratch_path


def source_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the topic into a typed table, so downstream jobs need not parse it again."""
    parsed = parse_offers(_stream_topic_messages(spark, data_dir))
    landing_df = parsed.select("message_id", "broker_ts", "defect", *OFFER_FIELDS)
    return runner.drain_to_table(
        landing_df, output or new_scratch_path(spark, "landed")
    )


def stream_minute_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store sales metrics by category and marketplace for each closed one-minute window."""
    return _stream_to_table(spark, data_dir, MINUTE_STATS, output)


def stream_hourly_trends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store category trends and approximate distinct sessions for each closed hourly window."""
    return _stream_to_table(spark, data_dir, HOURLY_TRENDS, output)


def stream_anomaly_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and store every offer labelled as faulty as it arrives."""
    return _stream_to_table(spark, data_dir, ANOMALIES, output)


def sink_console(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Print minute stats to the console as windows close, and store them all without cleaning."""
    path = output or new_scratch_path(spark, "console")
    minutes_df = transforms.minute_stats(_stream_topic_messages(spark, data_dir))
    table = AppendTable(spark, f"{path}/table", minutes_df.schema)

    def append_and_print(batch_df: DataFrame, batch: runner.BatchContext) -> None:
        with cached(batch_df):
            table.append(batch_df, batch.commit_id)
            analytics.print_minutes(batch_df, batch)

    runner.await_all(runner.start(minutes_df, append_and_print, f"{path}/checkpoint"))
    return table.read()


def stream_fan_out(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fan out one topic to all three result tables and the console, then summarize the store."""
    path = output or new_scratch_path(spark, "analytics")
    store = ParquetStore(spark, f"{path}/store")
    messages = _stream_topic_messages(spark, data_dir)
    landing = LandingTable(spark, f"{path}/landed")
    analytics.run_analytics(messages, store, f"{path}/checkpoints", landing=landing)
    return analytics.summarize_store(store)


def stream_live_to_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the analytics as a service, using the broker and database in the session config.

    See ``streaming.service`` for the settings. With a broker, the job runs until it is stopped and
    requires a configured store and an ``output`` for checkpoints and rejected rows. Without one, it
    streams ``topic_messages`` and exits once it has caught up.
    """
    settings = ServiceSettings(spark)
    topic = settings.topic()
    if topic and not (output and settings.names_store):
        raise ValueError(
            "a service that reads a broker needs a named store and an output folder"
        )
    path = output or new_scratch_path(spark, "live")
    store = settings.store(path)
    landing = LandingTable(spark, f"{path}/landed")
    live_triggers = analytics.LIVE_TRIGGER_INTERVALS
    queries = analytics.start_analytics(
        topic.stream() if topic else _stream_topic_messages(spark, data_dir),
        store,
        f"{path}/checkpoints",
        (
            live_triggers
            if topic
            else dict.fromkeys(live_triggers, runner.IMMEDIATE_TRIGGER)
        ),
        landing=landing,
    )
    await_queries = runner.await_all if topic else runner.process_available_and_stop
    await_queries(*queries)
    landing.remove_passed()
    return analytics.summarize_store(store)


def stream_restart_recovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stop the minute stream after the topic's first day and resume it without duplicating rows."""
    path = output or new_scratch_path(spark, "restart")
    messages = read_table(spark, data_dir, "topic_messages").select(
        "msg_value", "broker_ts"
    )
    day = periods_since_epoch("broker_ts", DAY)
    first_day = messages.agg(F.min(day)).first()[0]
    replay = StreamReplay(
        messages, (day > F.lit(first_day)).cast("int"), f"{path}/topic"
    )
    minutes_df = fill_numeric_nulls(
        transforms.minute_stats(replay.stream()).drop("avg_price")
    )
    for run in (1, 2):
        replay.release(run)
        stored_df = runner.drain_to_table(
            minutes_df.withColumn("stored_in_run", F.lit(run)), path
        )
    return stored_df


def stream_late_data(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delay_minutes: int = 5,
) -> DataFrame:
    """Replay the topic in six-hour batches to reproduce the minute stats of a live consumer.

    Offers are aggregated while their window is open and dropped once it has closed. The watermark
    and dropped offers are written to ``<output>/progress`` at the end of each micro-batch.
    """
    path = output or new_scratch_path(spark, "late-data")
    fields = ["timestamp", "data_quality", "price_rub"]
    parsed = parse_offers(read_table(spark, data_dir, "topic_messages"), fields)
    batch_key = periods_since_epoch("broker_ts", 6 * HOUR)
    replay = StreamReplay(
        parsed.select("broker_ts", "defect", *fields), batch_key, f"{path}/topic"
    )
    minutes_df = transforms.minute_stats(
        replay.stream(), by=(), delay=f"{delay_minutes} minutes"
    )
    minutes_df = fill_numeric_nulls(minutes_df.drop("avg_price"))
    table = AppendTable(spark, f"{path}/table", minutes_df.schema)
    report = LatenessReport(spark, f"{path}/progress", delay_minutes)

    def append_and_report(batch_df: DataFrame, batch: runner.BatchContext) -> None:
        table.append(batch_df, batch.commit_id)
        report.add(batch.number, replay.block(batch.number))

    runner.run_replay(replay, minutes_df, append_and_report, f"{path}/checkpoint")
    return table.read()


def stream_dedupe_offers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate normal offers, which the topic may deliver more than once."""
    offers = transforms.deduplicate_offers(_stream_topic_messages(spark, data_dir))
    path = output or new_scratch_path(spark, "distinct-offers")
    return runner.drain_to_table(offers, path, mode="update", large_state=True)


def stream_anomaly_rate_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store an alert for each five-minute window in which over 30% of messages are anomalous."""
    alerts = transforms.anomaly_rate_alerts(_stream_topic_messages(spark, data_dir))
    return runner.drain_to_table(alerts, output or new_scratch_path(spark, "alerts"))


def stream_duplicate_origins(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lanes: int | None = None,
) -> DataFrame:
    """Join each duplicate to the original that arrived within five minutes of it.

    ``lanes`` is the number of salt buckets: a hot id is spread over that many tasks, and each
    duplicate is replicated as many times. The default, the square root of the cluster's core count
    (at least 8), balances skew against replication. A restart reuses the checkpoint's initial value.
    """
    path = output or new_scratch_path(spark, "origins")
    lanes = lanes or max(8, math.isqrt(spark.sparkContext.defaultParallelism))
    lanes = runner.pin_checkpoint_value(spark, f"{path}/checkpoint", "lanes", lanes)
    pairs = transforms.join_duplicates_to_originals(
        _stream_topic_messages(spark, data_dir), lanes=lanes
    )
    return runner.drain_to_table(pairs, path, large_state=True)


def stream_latest_offers(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Maintain a table of the latest price and stock for each product and marketplace."""
    path = output or new_scratch_path(spark, "latest-offers")
    messages = stream_in_batches(
        spark, data_dir, "topic_messages", batches, f"{path}/topic"
    )
    listings = transforms.extract_listings(messages)
    table = MergeOnReadTable(
        spark, f"{path}/table", listings.schema, transforms.get_latest_listings
    )
    query = runner.start(
        listings, lambda batch_df, _: table.upsert(batch_df), f"{path}/checkpoint"
    )
    runner.await_all(query)
    return table.read()


def _stream_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_messages")


def _stream_to_table(
    spark: SparkSession, data_dir: str, table: TableSpec, output: str | None
) -> DataFrame:
    path = output or new_scratch_path(spark, table.name)
    store = ParquetStore(spark, f"{path}/store")
    messages = _stream_topic_messages(spark, data_dir)
    analytics.run_analytics(
        messages, store, f"{path}/checkpoints", outputs=[table.name]
    )
    return store.read(table)
