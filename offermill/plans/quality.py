"""Jobs that validate and repair archived offers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.operators import repair
from offermill.operators.validation import CHECKS, audit_labels, flag_offers
from offermill.sinks.split import write_split
from offermill.sources.tables import read_table
from offermill.workspace import new_scratch_path


def validate_offers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate offer values, write the valid offers and quarantine the rest with their flags."""
    offers = read_table(spark, data_dir, "offer_archive")
    flag_columns = [*CHECKS, "valid"]
    tables = write_split(
        flag_offers(offers, read_table(spark, data_dir, "product_catalog")),
        F.when(F.col("valid"), "valid").otherwise("quarantine"),
        dict.fromkeys(["valid", "quarantine"], [*offers.columns, *flag_columns]),
        output or new_scratch_path(spark, "validated"),
    )
    return (
        tables["valid"]
        .unionByName(tables["quarantine"])
        .select("row_id", *flag_columns)
    )


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare labels with value checks to find offers mislabeled normal and undetected faults."""
    offers = read_table(spark, data_dir, "offer_archive")
    return audit_labels(
        flag_offers(offers, read_table(spark, data_dir, "product_catalog"))
    )


def dedupe_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate offers, removing redelivered rows and injected duplicates."""
    return repair.dedupe_offers(read_table(spark, data_dir, "offer_archive"))


def repair_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair anomalous offers whose label identifies a reversible fault."""
    offers = read_table(spark, data_dir, "offer_archive")
    return repair.repair_offers(offers, read_table(spark, data_dir, "product_catalog"))


def fill_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing or invalid prices with the product's last valid price at that time."""
    return repair.forward_fill_prices(read_table(spark, data_dir, "offer_archive"))


def last_normal_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add to each row the latest normal offer that arrived before it."""
    return repair.add_previous_normal_offer(
        read_table(spark, data_dir, "offer_archive")
    )
