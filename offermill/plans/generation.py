"""Jobs that generate seeded synthetic offers."""

import logging
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill import producer
from offermill.faults.ground_truth import read_fault_log
from offermill.faults.profile import GAP, FaultProfile
from offermill.functions.literals import create_literal_df
from offermill.functions.times import HOUR, MINUTE
from offermill.operators import synthesis
from offermill.operators.deliveries import with_running_totals
from offermill.operators.ordering import SlicedOrdering
from offermill.operators.synthesis import IndexedCatalog, Market, Sellers
from offermill.schemas import OFFER_FIELDS
from offermill.sources.replay import StreamReplay
from offermill.sources.tables import read_table
from offermill.sources.topics import FolderTopic
from offermill.streaming.generation import SlotPublisher
from offermill.streaming.runner import run_replay
from offermill.workspace import new_scratch_path

log = logging.getLogger(__name__)

FAST_CATEGORY = "Гаджеты"


def load_market(
    spark: SparkSession, data_dir: str, fast_category: str = FAST_CATEGORY
) -> Market:
    """Load the product catalog and pick lists from a data directory for sampling."""
    return Market(
        IndexedCatalog(read_table(spark, data_dir, "product_catalog")),
        Sellers.from_table(read_table(spark, data_dir, "pick_lists")),
        fast_category,
    )


def load_generator(
    spark: SparkSession, data_dir: str, profile: str = "default"
) -> producer.Generator:
    """Build a generator from a data directory's market data and the named fault profile."""
    fault_profile = FaultProfile.from_table(
        read_table(spark, data_dir, "fault_profiles"), profile
    )
    return producer.Generator(load_market(spark, data_dir), fault_profile)


def stamp_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a record ID, a jittered event time and metadata to each slot."""
    slots_with_metadata = synthesis.add_metadata(
        read_table(spark, data_dir, "offer_slots")
    )
    return slots_with_metadata.select(
        "counter", "record_id", "timestamp", "_metadata.*"
    )


def attach_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each slot a product sampled uniformly from the catalog."""
    catalog = IndexedCatalog(read_table(spark, data_dir, "product_catalog"))
    slots_with_product = synthesis.attach_product(
        read_table(spark, data_dir, "offer_slots"), catalog
    )
    return slots_with_product.select(
        "counter", "clock", "product_id", "product_name", "category"
    )


def attach_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each slot a marketplace, a region, a session and a seller rating."""
    sellers = Sellers.from_table(read_table(spark, data_dir, "pick_lists"))
    return synthesis.attach_seller(read_table(spark, data_dir, "offer_slots"), sellers)


def price_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample new prices from each product's range, lower at night and higher in the evening."""
    offers_with_price = synthesis.generate_price(
        _read_offers_with_ranges(spark, data_dir)
    )
    return offers_with_price.select(
        "counter", "product_id", "factor_low", "factor_high", "price_rub"
    )


def stock_by_category(
    spark: SparkSession, data_dir: str, fast_category: str = FAST_CATEGORY
) -> DataFrame:
    """Sample new stock levels from each product's range, lower in the fast-selling category."""
    offers_with_stock = synthesis.generate_stock(
        _read_offers_with_ranges(spark, data_dir), fast_category
    )
    return offers_with_stock.select("counter", "product_id", "fast_selling", "stock")


def synth_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a complete, fault-free synthetic offer for every slot."""
    slots = read_table(spark, data_dir, "offer_slots")
    offers = synthesis.synthesize_offers(slots, load_market(spark, data_dir))
    return offers.select("counter", *OFFER_FIELDS, "_metadata.*")


def first_n_emitted(spark: SparkSession, data_dir: str, count: int = 1000) -> DataFrame:
    """Limit the slots to exactly ``count`` emitted records, not counting gaps."""
    return synthesis.take_first_emitted(
        read_table(spark, data_dir, "offer_slots"), count
    )


def generate_and_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    count: int | None = None,
) -> DataFrame:
    """Generate and publish faulty offers, write a fault log, and return each slot's outcome."""
    path = output or new_scratch_path(spark, "producer")
    topic = FolderTopic(spark, f"{path}/topic")
    log_paths = producer.LogPaths(faults=f"{path}/fault_log")
    slots = read_table(spark, data_dir, "offer_slots")
    producer.generate_and_publish(
        slots, load_generator(spark, data_dir), topic, log_paths, count
    )
    published = topic.read().selectExpr(
        "counter",
        "true AS published",
        "fault",
        "string(msg_key) AS msg_key",
        "msg_value",
    )
    gaps = read_fault_log(spark, log_paths.faults).filter(F.col("type") == GAP)
    unpublished = gaps.selectExpr("counter", "false AS published", "type AS fault")
    return published.unionByName(unpublished, allowMissingColumns=True)


def stream_generate_offers(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Stream slots in counter order and publish faulty synthetic offers to a topic."""
    path = output or new_scratch_path(spark, "streaming-producer")
    topic = FolderTopic(spark, f"{path}/topic")
    _publish_slot_stream(spark, data_dir, path, batches, topic, producer.LogPaths())
    return topic.read().selectExpr(
        "counter", "clock", "fault", "string(msg_key) AS msg_key", "msg_value"
    )


def stream_delivery_log(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Publish to a topic with simulated outages and return the delivery log with running totals.

    The topic is unavailable for the first minute of each hour. Failed sends are logged and not
    retried. ``received`` is counted from the topic itself.
    """
    path = output or new_scratch_path(spark, "logging-producer")
    is_outage = F.pmod(F.unix_micros("clock"), HOUR) < MINUTE
    topic = FolderTopic(spark, f"{path}/topic", refuses=is_outage)
    log_paths = producer.LogPaths(deliveries=f"{path}/delivery_log")
    _publish_slot_stream(spark, data_dir, path, batches, topic, log_paths)
    delivery_log = log_paths.read_deliveries(spark)
    received_counts = (
        topic.read().groupBy("counter").agg(F.count("*").alias("received"))
    )
    log_with_counts = delivery_log.join(received_counts, "counter", "left").fillna(
        {"received": 0}
    )
    return with_running_totals(
        log_with_counts, SlicedOrdering(delivery_log, ["counter"], within=["run_id"])
    )


def generate_export_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fault_rate: float = 0.15,
    count: int | None = None,
) -> DataFrame:
    """Write one faulty dataset as JSON Lines, CSV and Parquet; return row counts per format."""
    reports = producer.generate_files(
        read_table(spark, data_dir, "offer_slots"),
        load_generator(spark, data_dir),
        output or new_scratch_path(spark, "exports"),
        ["jsonl", "csv", "parquet"],
        fault_rate,
        count,
    )
    report_schema = {
        "file_format": "string",
        "emitted": "bigint",
        "written": "bigint",
        "skipped": "bigint",
    }
    return create_literal_df(spark, map(astuple, reports), report_schema)


def _publish_slot_stream(
    spark: SparkSession,
    data_dir: str,
    path: str,
    batches: int,
    topic: FolderTopic,
    log_paths: producer.LogPaths,
) -> None:
    slots = read_table(spark, data_dir, "offer_slots")
    checkpoint_path = f"{path}/checkpoint"
    batched_slots = SlicedOrdering(slots, ["counter"], slices=batches).sliced(
        slots, "slice"
    )
    replay = StreamReplay(batched_slots, F.col("slice"), f"{path}/slots")
    publisher = SlotPublisher(
        spark, load_generator(spark, data_dir), topic, checkpoint_path, log_paths
    )
    run_replay(replay, replay.stream(), publisher, checkpoint_path)
    log.info("in all: %s", publisher.totals)


def _read_offers_with_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    offers = read_table(spark, data_dir, "base_offers").select(
        "counter", "clock", "product_id"
    )
    return offers.join(
        read_table(spark, data_dir, "product_catalog"), "product_id", "left"
    )
