"""Clean stored offers: deduplicate records, repair corrupted fields and forward-fill prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.functions.labels import has_invalid_price, has_valid_price, is_normal
from offermill.functions.text import unquote, remove_suffix
from offermill.functions.times import seconds_between
from offermill.operators.ordering import SlicedOrdering, last_before
from offermill.schemas import DUPLICATE_SUFFIX, STORED_OFFER_FIELDS

REPAIRABLE_FAULTS = (
    "negative_price",
    "future_timestamp",
    "extra_quotes",
    "encoding_problem",
    "missing_fields",
)


def dedupe_offers(offers: DataFrame) -> DataFrame:
    """Deduplicate offers by ``base_id``, the record ID without the duplicate suffix.

    Originals take precedence over suffixed duplicates, then the earliest received row is kept.
    ``copies`` counts the dropped rows. Rows without an ID are all kept. Using an aggregate lets
    each task reduce large groups before the shuffle.
    """
    record_id = F.col("record_id")
    precedence = F.struct(record_id.endswith(DUPLICATE_SUFFIX), "received_at", "row_id")
    deduped_df = offers.groupBy(
        remove_suffix(record_id, DUPLICATE_SUFFIX).alias("base_id"),
        F.when(record_id.isNull(), F.col("row_id")),
    ).agg(
        F.min_by(F.struct("row_id", *STORED_OFFER_FIELDS), precedence).alias("kept"),
        (F.count("*") - 1).alias("copies"),
    )
    return deduped_df.select(
        "kept.row_id",
        "base_id",
        "copies",
        *[f"kept.{name}" for name in STORED_OFFER_FIELDS],
    )


def repair_offers(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Repair and return the offers with a label in ``REPAIRABLE_FAULTS``, adding a ``changed`` flag."""
    fault_type = F.col("data_quality")
    lookup_df = catalog.select(
        "product_id", F.struct("product_name", "category").alias("listed")
    )

    def strip_extra_quotes(name: str) -> Column:
        return F.when(fault_type == "extra_quotes", unquote(F.col(name)))

    def fill_from_catalog(name: str) -> Column:
        return F.when(
            fault_type == "missing_fields", F.coalesce(name, f"listed.{name}")
        )

    repairs = {
        "product_name": [
            strip_extra_quotes("product_name"),
            fill_from_catalog("product_name"),
            F.when(fault_type == "encoding_problem", F.col("listed.product_name")),
        ],
        "category": [strip_extra_quotes("category"), fill_from_catalog("category")],
        "user_region": [strip_extra_quotes("user_region")],
        "price_rub": [
            F.when(fault_type == "negative_price", F.expr("abs(bigint(price_rub))"))
        ],
        "event_ts": [F.when(fault_type == "future_timestamp", F.col("received_at"))],
    }
    return (
        offers.filter(fault_type.isin(*REPAIRABLE_FAULTS))
        .join(lookup_df, "product_id", "left")
        .withColumn("before", F.struct(*repairs))
        .withColumns(
            {name: F.coalesce(*values, name) for name, values in repairs.items()}
        )
        .withColumn("changed", ~F.struct(*repairs).eqNullSafe(F.col("before")))
        .select("row_id", *STORED_OFFER_FIELDS, "changed")
    )


def forward_fill_prices(offers: DataFrame) -> DataFrame:
    """For each missing or invalid price, return the product's last valid price as of that time.

    This as-of join avoids fan-out: valid and invalid offers are sorted together per product, with
    valid offers first on timestamp ties, and the last valid price is carried forward.
    """
    needs_price = has_invalid_price()
    timeline_df = (
        offers.filter("product_id IS NOT NULL AND event_ts IS NOT NULL")
        .filter(has_valid_price() | needs_price)
        .select(
            "row_id",
            "product_id",
            "event_ts",
            "price_rub",
            needs_price.alias("needs_price"),
        )
    )
    price_source = F.when(
        ~F.col("needs_price"), F.struct("row_id", "price_rub", "event_ts")
    )
    return (
        SlicedOrdering(
            timeline_df, ["event_ts", "needs_price", "row_id"], within=["product_id"]
        )
        .running(timeline_df, source=last_before(price_source))
        .filter("needs_price")
        .select(
            "row_id",
            "product_id",
            "event_ts",
            F.col("source.row_id").alias("source_row_id"),
            F.col("source.price_rub").alias("filled_price"),
            seconds_between("source.event_ts", "event_ts").alias("age_seconds"),
        )
    )


def add_previous_normal_offer(offers: DataFrame) -> DataFrame:
    """For each row, return the most recent normal offer received strictly before it."""
    offer_cols = ["row_id", "record_id", "product_id", "price_rub", "event_ts"]
    with_previous_df = SlicedOrdering(offers, ["received_at", "row_id"]).running(
        offers, normal=last_before(F.when(is_normal(), F.struct(*offer_cols)))
    )
    return with_previous_df.selectExpr(
        "row_id", *[f"normal.{name} AS last_{name}" for name in offer_cols]
    )
