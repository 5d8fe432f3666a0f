"""Predicates and helpers for producer-assigned data quality labels, counters and record ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offermill.schemas import NORMAL

# Producers intentionally skip every counter that is a multiple of this interval.
GAP_INTERVAL = 1000


def is_normal() -> Column:
    return F.col("data_quality") == NORMAL


def is_anomalous() -> Column:
    """Match any label except ``normal``. Unlabelled offers are neither normal nor anomalous."""
    return F.col("data_quality") != NORMAL


def has_valid_price() -> Column:
    return is_normal() & (F.col("price_rub") > 0)


def has_invalid_price() -> Column:
    """Return whether the price is null or the record is labelled with a price fault."""
    has_price_fault = F.coalesce(
        F.col("data_quality").isin("negative_price", "huge_price"), F.lit(False)
    )
    return F.isnull("price_rub") | has_price_fault


def is_gap(counter: str = "counter") -> Column:
    return F.col(counter) % GAP_INTERVAL == 0


def format_record_id(counter: Column) -> Column:
    """Return ``rec_`` plus the counter, zero-padded to eight digits and never truncated."""
    digits = counter.cast("string")
    return F.concat(
        F.lit("rec_"), F.lpad(digits, F.greatest(F.length(digits), F.lit(8)), "0")
    )


def parse_record_counter(record_id: Column) -> Column:
    """Extract the counter from a record id, or null for duplicate ids and other formats."""
    return F.regexp_extract(record_id, r"\Arec_([0-9]{1,18})\z", 1).try_cast("bigint")
