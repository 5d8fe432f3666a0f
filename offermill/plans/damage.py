"""Jobs that inject known faults into a user's tables to test downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.faults import injection, rules
from offermill.faults.ground_truth import (
    count_routes_by_fault,
    format_fault_log_lines,
    read_fault_log,
)
from offermill.faults.profile import FaultProfile
from offermill.functions.draws import SeededRandom
from offermill.functions.labels import is_gap
from offermill.functions.times import format_iso_timestamp
from offermill.operators.encoding import encode_messages, with_envelope
from offermill.schemas import STORED_OFFER_FIELDS
from offermill.sources.tables import read_table
from offermill.workspace import new_scratch_path

_OFFER_COLUMNS = ["counter", *STORED_OFFER_FIELDS]


def assign_faults(
    spark: SparkSession, data_dir: str, profile: str = "default"
) -> DataFrame:
    """Assign at most one fault to each slot, using the weights of a fault profile."""
    return _assign_slot_faults(
        spark, data_dir, _load_fault_profile(spark, data_dir, profile)
    )


def assign_faults_at_rate(
    spark: SparkSession, data_dir: str, rate: float = 0.15
) -> DataFrame:
    """Assign faults to slots at the given overall rate, with all fault types equally likely."""
    return _assign_slot_faults(
        spark, data_dir, _load_fault_profile(spark, data_dir).at_rate(rate)
    )


def fault_data_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop every thousandth offer, leaving gaps in the ID sequence."""
    return injection.drop_gap_rows(read_table(spark, data_dir, "base_offers"))


def fault_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three fields from 3% of the offers."""
    return _inject_fault(_read_base_offers(spark, data_dir), "missing_fields").select(
        *_OFFER_COLUMNS, "absent_fields"
    )


def fault_extra_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add stray double quotes to the name, category and region of 2% of the offers."""
    return _inject_fault(_read_base_offers(spark, data_dir), "extra_quotes").select(
        *_OFFER_COLUMNS
    )


def fault_negative_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make the price negative in 1% of the offers."""
    return _inject_fault(_read_base_offers(spark, data_dir), "negative_price").select(
        *_OFFER_COLUMNS
    )


def fault_huge_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the price by a factor of 100 to 10,000 in 0.5% of the offers."""
    return _inject_fault(_read_base_offers(spark, data_dir), "huge_price").select(
        *_OFFER_COLUMNS
    )


def fault_future_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift the event time up to ten years into the future in 1% of the offers."""
    return _inject_fault(_read_base_offers(spark, data_dir), "future_timestamp").select(
        *_OFFER_COLUMNS
    )


def fault_duplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace 2% of the offers with a marked duplicate of the previous normal offer."""
    return _inject_fault(_read_base_offers(spark, data_dir), "duplicate").select(
        *_OFFER_COLUMNS, "source_counter"
    )


def fault_null_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the product and seller fields to null and omit the session in 1% of the offers."""
    return _inject_fault(_read_base_offers(spark, data_dir), "null_values").select(
        *_OFFER_COLUMNS, "absent_fields"
    )


def fault_sql_injection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append an injection string to one field in 0.5% of the offers.

    The event time is formatted as a string so that it can also be targeted.
    """
    offers = _read_base_offers(spark, data_dir).withColumn(
        "event_ts", format_iso_timestamp("event_ts")
    )
    return _inject_fault(offers, "sql_injection").select(*_OFFER_COLUMNS)


def fault_encoding_problem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrupt the encoding of the product name in 1% of the offers.

    Names are returned as binary because some are not valid UTF-8.
    """
    faulty_offers = _inject_fault(
        _read_base_offers(spark, data_dir), "encoding_problem"
    ).select(*_OFFER_COLUMNS)
    return faulty_offers.withColumn(
        "product_name", F.col("product_name").cast("binary")
    )


def fault_malformed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the offers as JSON and replace 1.5% of the payloads with malformed JSON."""
    return _build_faulty_payloads(spark, data_dir, "malformed_json")


def fault_binary_garbage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the offers as JSON and replace 0.3% of the payloads with random bytes."""
    return _build_faulty_payloads(spark, data_dir, "binary_garbage")


def fault_empty_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the offers as JSON and replace 0.5% of the payloads with an empty object."""
    return _build_faulty_payloads(spark, data_dir, "empty_record")


def custom_fault(
    spark: SparkSession, data_dir: str, profile: str = "custom"
) -> DataFrame:
    """Inject faults using the built-in rules and two custom ones: zero stock and kopeck prices."""
    fault_rules = {
        **rules.build_offer_rules("event_ts"),
        "zero_stock": rules.set_columns(stock="0"),
        "price_times_100": rules.set_columns(price_rub="price_rub * 100"),
    }
    offers = _read_base_offers(spark, data_dir).withColumn(
        "price_rub", F.col("price_rub").cast("bigint")
    )
    faulty_offers = injection.inject_faults(
        offers, _load_fault_profile(spark, data_dir, profile), fault_rules
    )
    return faulty_offers.select(*_OFFER_COLUMNS)


def inject_faults_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject four built-in faults into ``orders``, a table that does not use the offer schema."""
    orders = read_table(spark, data_dir, "orders")
    fault_rules = {
        "fault_extra_quotes": rules.add_quotes(["o_orderstatus", "o_orderpriority"]),
        "fault_negative_price": rules.negate("o_totalprice"),
        "fault_huge_price": rules.inflate("o_totalprice"),
        "fault_future_timestamp": rules.postdate("o_orderdate"),
    }
    profile = FaultProfile.built_in(
        *[name.removeprefix("fault_") for name in fault_rules]
    )
    faulty_orders = injection.inject_faults(
        orders, profile, fault_rules, SeededRandom(row_id="o_orderkey")
    )
    return faulty_orders.select(*orders.columns, "data_quality")


def write_fault_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write injected faults and gaps as JSON Lines; return each counter with its log entry."""
    path = output or new_scratch_path(spark, "fault-log")
    faulty_records = _build_faulty_records(
        spark, data_dir, _load_fault_profile(spark, data_dir), gaps=True
    )
    format_fault_log_lines(faulty_records).write.text(path)
    counters = _read_base_offers(spark, data_dir).select(
        "counter", is_gap().alias("is_gap")
    )
    return counters.join(read_fault_log(spark, path), "counter", "left")


def fault_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject faults, then encode, parse and route the rows and check each one's route."""
    profile = _load_fault_profile(spark, data_dir)
    return count_routes_by_fault(
        _build_faulty_records(spark, data_dir, profile, gaps=True), profile
    )


def _read_base_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "base_offers")


def _load_fault_profile(
    spark: SparkSession, data_dir: str, name: str = "default"
) -> FaultProfile:
    return FaultProfile.from_table(read_table(spark, data_dir, "fault_profiles"), name)


def _assign_slot_faults(
    spark: SparkSession, data_dir: str, profile: FaultProfile
) -> DataFrame:
    slots = injection.assign_faults(
        read_table(spark, data_dir, "offer_slots"), profile, gaps=True
    )
    return slots.select("counter", is_gap().alias("is_gap"), "fault")


def _inject_fault(offers: DataFrame, fault: str) -> DataFrame:
    profile = FaultProfile.built_in(fault)
    return injection.inject_faults(offers, profile, rules.build_offer_rules("event_ts"))


def _build_faulty_records(
    spark: SparkSession, data_dir: str, profile: FaultProfile, gaps: bool = False
) -> DataFrame:
    """Build producer records from the base offers, with string timestamps and injected faults."""
    offers = (
        _read_base_offers(spark, data_dir)
        .withColumn("timestamp", format_iso_timestamp("event_ts"))
        .drop("event_ts")
    )
    return with_envelope(
        injection.inject_faults(offers, profile, rules.build_offer_rules(), gaps=gaps)
    )


def _build_faulty_payloads(spark: SparkSession, data_dir: str, fault: str) -> DataFrame:
    messages = encode_messages(
        _build_faulty_records(spark, data_dir, FaultProfile.built_in(fault))
    )
    has_fault = F.col("fault") == fault
    return messages.withColumn("hit", has_fault).selectExpr(
        "counter", "clock", "hit", "msg_value AS payload"
    )
