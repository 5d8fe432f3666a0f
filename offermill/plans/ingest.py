"""Jobs that parse, route and clean offers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.operators import cleaning, parsing, sales
from offermill.operators.salvage import salvage_offers
from offermill.schemas import MINUTE_STATS, OFFER_FIELDS, STORED_OFFER_FIELDS
from offermill.sinks.split import write_split
from offermill.sources.tables import read_table
from offermill.streaming import transforms
from offermill.workspace import new_scratch_path


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message into a typed offer and flag whether parsing succeeded."""
    parsed_offers = parsing.parse_offers(read_table(spark, data_dir, "topic_messages"))
    return parsed_offers.select(
        "message_id", F.isnull("defect").alias("readable"), *OFFER_FIELDS
    )


def filter_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's offers that are labeled normal."""
    offers = parsing.filter_normal_offers(read_table(spark, data_dir, "topic_messages"))
    return offers.select("message_id", *OFFER_FIELDS)


def filter_anomalous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's offers that have a label other than normal."""
    offers = parsing.filter_anomalous_offers(
        read_table(spark, data_dir, "topic_messages")
    )
    return offers.select("message_id", *OFFER_FIELDS)


def anomaly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's anomalies without cleaning, so faults can be inspected as received."""
    return transforms.anomalies(read_table(spark, data_dir, "topic_messages"))


def route_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route every message to the normal, anomalous or rejected (quarantine) table."""
    messages = read_table(spark, data_dir, "topic_messages")
    routing_columns = ["message_id", "route", "reason"]
    result_columns = [*routing_columns, "record_id", "data_quality"]
    tables = write_split(
        parsing.route_offers(parsing.parse_offers(messages)),
        F.col("route"),
        {
            "normal": [*routing_columns, *OFFER_FIELDS],
            "anomalous": [*routing_columns, *OFFER_FIELDS],
            "rejected": [*result_columns, "msg_key", "msg_value", "broker_ts"],
        },
        output or new_scratch_path(spark, "routes"),
    )
    return reduce(
        DataFrame.unionByName,
        [table.select(*result_columns) for table in tables.values()],
    )


def salvage_broken_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover offers from malformed JSON and quarantine those that cannot be fully parsed."""
    recovered_offers = salvage_offers(read_table(spark, data_dir, "topic_messages"))
    columns = ["message_id", "whole", *OFFER_FIELDS]
    tables = write_split(
        recovered_offers,
        F.when(F.col("whole"), "salvaged").otherwise("quarantine"),
        {"salvaged": columns, "quarantine": [*columns, "msg_value"]},
        output or new_scratch_path(spark, "salvage"),
    )
    return tables["salvaged"].unionByName(tables["quarantine"].select(*columns))


def sanitize_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip characters that must not be written to the store from the archive's string columns."""
    return cleaning.sanitize_strings(_read_archived_offers(spark, data_dir))


def fill_numeric_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace nulls with zero in the archive's numeric columns."""
    return cleaning.fill_numeric_nulls(_read_archived_offers(spark, data_dir))


def conform_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's per-minute statistics, cleaned and cast to the target table's schema."""
    minute_stats = sales.minute_stats(
        sales.filter_sales_offers(_read_archived_offers(spark, data_dir))
    )
    return cleaning.conform_to_schema(
        cleaning.clean_for_store(minute_stats), MINUTE_STATS
    )


def _read_archived_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offer_archive").select(
        "row_id", *STORED_OFFER_FIELDS
    )
