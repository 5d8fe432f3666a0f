"""Analyse dirty marketplace offers, or make faulty ones to test a consumer with."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from offermill import producer
from offermill.functions.draws import DEFAULT_SEED
from offermill.operators.synthesis import Market
from offermill.plans import discover_jobs
from offermill.plans.generation import load_generator
from offermill.schemas import RESULT_TABLES
from offermill.session import build_session
from offermill.sinks.exports import WRITERS
from offermill.sinks.jdbc import JdbcStore
from offermill.sinks.stores import ParquetStore
from offermill.sources.files import load_jsonl, summarize_load
from offermill.sources.slots import generate_slots, stream_slots
from offermill.sources.topics import FolderTopic, KafkaTopic, Topic
from offermill.streaming.analytics import run_analytics, summarize_store
from offermill.streaming.generation import SlotPublisher
from offermill.streaming.landing import LandingTable
from offermill.streaming.runner import IMMEDIATE_TRIGGER, await_all, start


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("offermill").setLevel(logging.INFO)
    args.command(args)


def list_jobs(args: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    jobs = sorted(discover_jobs().items())
    print(
        "".join(f"{name:<28} {job.__doc__.splitlines()[0]}\n" for name, job in jobs),
        end="",
    )


def run(args: argparse.Namespace) -> None:
    """Run a ready-made job over a folder of tables."""
    job = discover_jobs()[args.job]
    options = {"output": args.output} if args.output else {}
    if options and "output" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.job} writes nothing itself; keep its result with --save"
        )
    result_df = job(_create_session(args), args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


def produce(args: argparse.Namespace) -> None:
    """Publish faulty test offers to a topic: a given number, or without end."""
    spark = _create_session(args)
    generator = _generator(spark, args)
    topic = _topic(spark, args)
    log_paths = producer.LogPaths(args.fault_log, args.delivery_log, args.run_id)
    if args.count is not None:
        slots_df = generate_slots(spark, args.count, datetime.now(UTC), args.per_second)
        print(producer.generate_and_publish(slots_df, generator, topic, log_paths))
        return
    publisher = SlotPublisher(spark, generator, topic, args.checkpoint, log_paths)
    try:
        await_all(
            start(
                stream_slots(spark, args.per_second),
                publisher,
                args.checkpoint,
                IMMEDIATE_TRIGGER,
            )
        )
    finally:
        print(publisher.totals)


def export(args: argparse.Namespace) -> None:
    """Write faulty test offers as files, one folder per format."""
    spark = _create_session(args)
    slots_df = generate_slots(spark, args.count, datetime.now(UTC), args.per_second)
    generator = _generator(spark, args)
    for report in producer.generate_files(
        slots_df, generator, args.folder, args.formats
    ):
        print(
            f"{report.file_format}: {report.written} written, {report.skipped} skipped"
        )


def consume(args: argparse.Namespace) -> None:
    """Feed minute figures, hourly trends and anomalies from a topic into a store."""
    spark = _create_session(args)
    rejects_path = args.rejects or f"{args.checkpoint}/rejects"
    store_kwargs = {
        "database": args.database,
        "rejects": rejects_path,
        "strict": args.strict,
    }
    if args.store.startswith("jdbc:"):
        jdbc_options = dict(args.jdbc_option)
        store = JdbcStore(
            spark, args.store, args.table_options, options=jdbc_options, **store_kwargs
        )
    else:
        store = ParquetStore(spark, args.store, **store_kwargs)
    topic = _topic(spark, args, startingOffsets="earliest" if args.once else "latest")
    landing = LandingTable(spark, args.landing) if args.landing else None
    run_kwargs = {
        "live": not args.once,
        "landing": landing,
        "console_rows": args.console_rows,
    }
    run_analytics(topic.stream(), store, args.checkpoint, **run_kwargs)
    summarize_store(store).show(truncate=False)


def maintain(args: argparse.Namespace) -> None:
    """Merge the small files of a folder store's closed days, and expire old days."""
    store = ParquetStore(_create_session(args), args.store, args.database)
    store.set_up(RESULT_TABLES)
    for table in RESULT_TABLES:
        for path in store.maintain(table, args.keep_days):
            print(f"no longer part of the store: {path}")


def load(args: argparse.Namespace) -> None:
    """Load JSON lines into a typed table, and set broken lines aside."""
    summarize_load(load_jsonl(_create_session(args), args.source, args.target)).show(
        truncate=False
    )


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.cores)


def _generator(spark: SparkSession, args: argparse.Namespace) -> producer.Generator:
    if args.tables:
        generator = load_generator(spark, args.tables, args.profile or "default")
    elif args.profile:
        raise SystemExit("--profile needs --tables")
    else:
        generator = producer.Generator(Market.default(spark))
    return replace(generator, seed=args.seed).at_rate(args.fault_rate)


def _topic(spark: SparkSession, args: argparse.Namespace, **defaults: str) -> Topic:
    if args.bootstrap:
        return KafkaTopic(
            spark, args.bootstrap, args.topic, defaults | dict(args.kafka_option)
        )
    return FolderTopic(spark, args.topic)


def _parse_option(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="offermill", description=__doc__)
    parser.add_argument("--cores", type=int, help="run locally on this many cores")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name, handler, *parents) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_option,
        "metavar": "NAME=VALUE",
    }

    topic_parser = argparse.ArgumentParser(add_help=False)
    topic_parser.add_argument(
        "--topic", required=True, help="a Kafka topic, or else a folder"
    )
    topic_parser.add_argument(
        "--bootstrap", help="Kafka servers; without them the topic is a folder"
    )
    topic_parser.add_argument(
        "--kafka-option", help="passed on to the Kafka connector", **key_value_kwargs
    )

    generator_parser = argparse.ArgumentParser(add_help=False)
    generator_parser.add_argument(
        "--tables", help="your own product_catalog, pick_lists and fault_profiles"
    )
    generator_parser.add_argument(
        "--profile", help="the name of one of those fault profiles"
    )
    generator_parser.add_argument(
        "--fault-rate", type=float, help="one rate for all faults together"
    )
    generator_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    generator_parser.add_argument(
        "--per-second", type=int, default=1000, help="offers per second of clock"
    )

    add_command("list", list_jobs)

    run_parser = add_command("run", run)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir", help="the folder of input tables")
    run_parser.add_argument("--output", help="where a job that writes keeps its files")
    run_parser.add_argument(
        "--save", help="write the result here instead of showing its first rows"
    )

    produce_parser = add_command("produce", produce, generator_parser, topic_parser)
    produce_parser.add_argument(
        "--fault-log", help="a folder for the log of faults and gaps"
    )
    produce_parser.add_argument(
        "--delivery-log", help="a folder for the log of all sends"
    )
    produce_parser.add_argument(
        "--run-id", type=int, default=1, help="this run's number in that log"
    )
    mode_group = produce_parser.add_mutually_exclusive_group(required=True)
    mode_group.add_argument("--count", type=int, help="stop after this many records")
    mode_group.add_argument(
        "--checkpoint", help="run without end, resuming from this folder"
    )

    export_parser = add_command("export", export, generator_parser)
    export_parser.add_argument("folder")
    export_parser.add_argument("--count", type=int, default=10_000)
    export_parser.add_argument(
        "--formats", nargs="+", choices=WRITERS, default=["parquet"]
    )

    consume_parser = add_command("consume", consume, topic_parser)
    consume_parser.add_argument(
        "--store", required=True, help="a JDBC URL, or else a folder"
    )
    consume_parser.add_argument(
        "--checkpoint", required=True, help="the folder to resume from"
    )
    consume_parser.add_argument(
        "--database", help="its name on the server, or in Spark's catalog"
    )
    consume_parser.add_argument(
        "--table-options", default="", help="ends each JDBC CREATE TABLE"
    )
    consume_parser.add_argument(
        "--jdbc-option", help="passed on to the JDBC connector", **key_value_kwargs
    )
    consume_parser.add_argument(
        "--rejects", help="a folder for refused rows; else in the checkpoint"
    )
    consume_parser.add_argument(
        "--strict", action="store_true", help="refuse nulls and far-off times"
    )
    consume_parser.add_argument(
        "--console-rows", type=int, help="print at most so many per batch"
    )
    consume_parser.add_argument(
        "--landing", help="parse the topic only once, into this folder"
    )
    consume_parser.add_argument(
        "--once", action="store_true", help="end after the waiting messages"
    )

    maintain_parser = add_command("maintain", maintain)
    maintain_parser.add_argument(
        "store", help="a folder store that no consumer is writing to"
    )
    maintain_parser.add_argument("--database", help="its name in Spark's catalog")
    maintain_parser.add_argument(
        "--keep-days", type=int, help="expire the days before these"
    )

    load_parser = add_command("load", load)
    load_parser.add_argument("source", help="a folder of JSON lines")
    load_parser.add_argument(
        "target", help="a new folder for the table and the quarantine"
    )
    return parser
