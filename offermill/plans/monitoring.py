"""Jobs that monitor the producers and the topic."""

from pyspark.sql import DataFrame, SparkSession

from offermill.faults.profile import FaultProfile
from offermill.operators import deliveries, reconciliation, topic_profile
from offermill.sources.tables import read_table


def delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sent and failed record counts, duration and throughput for each producer run."""
    return deliveries.compute_delivery_stats(
        read_table(spark, data_dir, "delivery_log")
    )


def running_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cumulative count and throughput at every hundredth delivered record."""
    return deliveries.compute_running_throughput(
        read_table(spark, data_dir, "delivery_log")
    )


def producer_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages of two seconds or more within each run and count their failed sends."""
    return deliveries.detect_outages(read_table(spark, data_dir, "delivery_log"))


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the delivery log with the topic to find lost, duplicated and unlogged records."""
    delivery_log = read_table(spark, data_dir, "delivery_log")
    return reconciliation.reconcile_deliveries(
        delivery_log, read_table(spark, data_dir, "topic_messages")
    )


def reconcile_fault_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged and unlogged faults that reached the topic, by fault type."""
    fault_log = read_table(spark, data_dir, "fault_log")
    return reconciliation.reconcile_faults(
        fault_log, read_table(spark, data_dir, "topic_messages")
    )


def fault_rate_report(
    spark: SparkSession, data_dir: str, profile: str = "default"
) -> DataFrame:
    """Compare the topic's observed fault rates with those expected from a fault profile."""
    expected_profile = FaultProfile.from_table(
        read_table(spark, data_dir, "fault_profiles"), profile
    )
    return reconciliation.compare_fault_rates(
        read_table(spark, data_dir, "topic_messages"), expected_profile
    )


def record_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the topic's record IDs, distinguishing planned gaps from lost records."""
    return reconciliation.find_record_id_gaps(
        read_table(spark, data_dir, "topic_messages")
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed payload keys and types to detect drift from the declared schema."""
    return topic_profile.profile_fields(read_table(spark, data_dir, "topic_messages"))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offer count and revenue that could be dropped as late at each watermark delay."""
    return topic_profile.profile_lateness(read_table(spark, data_dir, "topic_messages"))


def routing_key_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topic's total and peak load per routing key."""
    return topic_profile.profile_routing_keys(
        read_table(spark, data_dir, "topic_messages")
    )
