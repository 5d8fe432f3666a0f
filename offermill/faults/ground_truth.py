"""Log injected faults and check that a consumer routes them correctly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.faults.profile import GAP, UNLABELLED_FAULTS, FaultProfile
from offermill.functions.json_text import to_json_object
from offermill.functions.literals import create_literal_df
from offermill.functions.times import format_iso_timestamp
from offermill.operators.encoding import (
    encode_messages,
    sanitize_utf8_records,
    with_envelope,
)
from offermill.operators.parsing import ROUTES, parse_offers, route_offers
from offermill.schemas import NORMAL, ddl

LOG_FIELDS = {
    "counter": "bigint",
    "type": "string",
    "record_id": "string",
    "timestamp": "timestamp",
}

# Placeholder record ids logged for non-object payloads and empty records, respectively.
RAW_PAYLOAD_ID = "non_dict"
EMPTY_RECORD_ID = "unknown"


def format_fault_log_lines(injected_df: DataFrame) -> DataFrame:
    """Return one JSON ``line`` of ``LOG_FIELDS`` per fault or gap. Gaps omit the record id."""
    fault = F.col("fault")
    record_id = (
        F.when(fault.isin("malformed_json", "binary_garbage"), RAW_PAYLOAD_ID)
        .when(fault == "empty_record", EMPTY_RECORD_ID)
        .otherwise(F.col("record_id"))
    )
    fields = {
        "counter": F.col("counter"),
        "type": fault,
        "record_id": record_id,
        "timestamp": format_iso_timestamp("clock"),
    }
    line = to_json_object(fields, absent=F.when(fault == GAP, F.lit(["record_id"])))
    return injected_df.filter(fault != NORMAL).select(line.alias("line"))


def read_fault_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a fault log, failing on any line that does not match the ``LOG_FIELDS`` schema."""
    reader = spark.read.schema(ddl(LOG_FIELDS)).option("timeZone", "UTC")
    return reader.json(path, mode="FAILFAST", recursiveFileLookup=True)


def count_routes_by_fault(injected_df: DataFrame, profile: FaultProfile) -> DataFrame:
    """Encode records, route them using only their payload bytes, and count routes per fault."""
    is_gap = F.col("fault") == GAP
    messages_df = encode_messages(sanitize_utf8_records(with_envelope(injected_df)))
    parsed_df = parse_offers(messages_df.select("fault", "msg_value"), ["data_quality"])
    routed_df = route_offers(parsed_df).select(
        "fault", F.when(is_gap, "none").otherwise(F.col("route")).alias("route")
    )
    fault_names = {NORMAL, GAP, *(entry.name for entry in profile.entries)}
    all_faults_df = create_literal_df(
        injected_df.sparkSession,
        [(name, None) for name in sorted(fault_names)],
        {"fault": "string", "route": "string"},
    )
    route = F.col("route")
    return (
        routed_df.unionByName(all_faults_df)
        .groupBy("fault", _expected_route().alias("expected_route"))
        .agg(
            F.count(route).alias("planted"),
            *[F.count_if(route == name).alias(f"to_{name}") for name in ROUTES],
            F.count_if(route != _expected_route()).alias("misrouted"),
        )
    )


def _expected_route() -> Column:
    fault = F.col("fault")
    return (
        F.when(fault == NORMAL, "normal")
        .when(fault == GAP, "none")
        .when(fault.isin(*UNLABELLED_FAULTS), "rejected")
        .otherwise("anomalous")
    )
