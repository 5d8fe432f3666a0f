"""Value-based offer validation, independent of the producer's data quality label."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.functions.aggregates import sum_or_zero
from offermill.functions.times import SECOND
from offermill.schemas import DUPLICATE_SUFFIX, STORED_OFFER_FIELDS

MAX_PRICE_PERCENT = 105
MAX_CLOCK_SKEW = 120 * SECOND

_REQUIRED_FIELDS = [name for name in STORED_OFFER_FIELDS if name != "data_quality"]
_QUOTABLE_FIELDS = ["product_name", "category", "user_region"]
_FREE_TEXT_FIELDS = [
    "product_id",
    "product_name",
    "category",
    "marketplace",
    "session_id",
    "user_region",
]

# The SQL predicate that sets each flag. A predicate that evaluates to null is treated as false.
CHECKS = {
    "incomplete": " OR ".join(f"{name} IS NULL" for name in _REQUIRED_FIELDS),
    "bad_price": "price_rub <= 0",
    "unknown_product": "product_id IS NOT NULL AND top_price IS NULL",
    "too_dear": f"price_rub * 100L > top_price * {MAX_PRICE_PERCENT}L",
    "future_time": f"unix_micros(event_ts) - unix_micros(received_at) > {MAX_CLOCK_SKEW}",
    "stray_quotes": " OR ".join(
        f"""endswith({name}, '"')""" for name in _QUOTABLE_FIELDS
    ),
    "hostile_text": f"""concat_ws('|', {", ".join(_FREE_TEXT_FIELDS)}) RLIKE "(?i)';|' or|<script" """,
    "control_chars": r"product_name RLIKE r'[\x00-\x1F]'",
    "copied": f"endswith(record_id, '{DUPLICATE_SUFFIX}')",
}


def flag_offers(
    offers: DataFrame, catalog: DataFrame, *catalog_exprs: str
) -> DataFrame:
    """Add a flag column for each of the ``CHECKS``, ``valid`` (no flag set) and ``top_price``.

    ``catalog_exprs`` are extra SQL expressions over the catalog, added by the same join.
    """
    price_lookup = catalog.selectExpr(
        "product_id", "price_range[1] AS top_price", *catalog_exprs
    )
    flag_exprs = [
        f"coalesce({predicate}, false) AS {name}" for name, predicate in CHECKS.items()
    ]
    flagged_offers = offers.join(price_lookup, "product_id", "left").selectExpr(
        "*", *flag_exprs
    )
    return flagged_offers.withColumn("valid", ~reduce(operator.or_, map(F.col, CHECKS)))


def audit_labels(flagged_offers: DataFrame) -> DataFrame:
    """Aggregate flagged offers and revenue by label and check. ``any`` combines all checks."""
    totals_by_flags = flagged_offers.groupBy(
        "data_quality", *CHECKS, (~F.col("valid")).alias("any")
    ).agg(F.count("*").alias("rows"), F.sum("price_rub").alias("revenue"))
    is_flagged = F.col("raised")
    return (
        totals_by_flags.unpivot(
            ["data_quality", "rows", "revenue"], None, "check_name", "raised"
        )
        .groupBy("data_quality", "check_name")
        .agg(
            F.sum("rows").alias("offers"),
            sum_or_zero(F.when(is_flagged, F.col("rows"))).alias("flagged"),
            sum_or_zero(F.when(is_flagged, F.col("revenue"))).alias("flagged_revenue"),
        )
        .selectExpr(
            "data_quality",
            "check_name",
            "offers",
            "flagged",
            "flagged / offers AS flagged_share",
            "flagged_revenue",
        )
    )
