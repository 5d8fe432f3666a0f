"""Idempotent storage of anomalies from numbered deliveries, which may be redelivered."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.functions.times import utc_date
from offermill.operators.cleaning import clean_for_store, conform_to_schema
from offermill.operators.sales import select_anomalies
from offermill.schemas import ANOMALIES, TableSpec
from offermill.sinks.appends import DELIVERY_KEY, DeliveryTable
from offermill.sinks.day_tables import DAY, DayPartitionedTable
from offermill.streaming.runner import await_all, start
from offermill.workspace import cached

ANOMALIES_BY_ARRIVAL = TableSpec(
    ANOMALIES.name,
    {**DELIVERY_KEY, "arrival_date": "date", **ANOMALIES.columns},
    ANOMALIES.sort_by,
)


def append_new_anomalies(offers: DataFrame, table: DeliveryTable) -> int:
    """Append the anomalies in ``offers`` that are not yet stored and return their count."""
    return table.deliver(select_anomalies(offers, keep=["row_id", "batch_id"]))


def store_deliveries(offers: DataFrame, path: str) -> DeliveryTable:
    """Write the anomalies in a stream's available offers to the anomalies table under ``path``."""
    table = DeliveryTable(offers.sparkSession, f"{path}/{ANOMALIES.name}", ANOMALIES)
    anomalies = select_anomalies(offers, keep=["row_id", "batch_id"])
    await_all(
        start(
            anomalies, lambda batch_df, _: table.deliver(batch_df), f"{path}/checkpoint"
        )
    )
    return table


def append_anomalies_by_arrival(offers: DataFrame, table: DayPartitionedTable) -> int:
    """Append new anomalies to an ``ANOMALIES_BY_ARRIVAL`` table and return their count.

    Each delivery is written to separate files. Rows are skipped if their day partition already
    contains them or has expired.
    """
    dated_offers = offers.withColumn("arrival_date", utc_date("received_at"))
    anomalies = select_anomalies(dated_offers, keep=[*DELIVERY_KEY, "arrival_date"])
    days = [
        row.arrival_date
        for row in anomalies.select("arrival_date").distinct().collect()
    ]
    active_days = [day for day in days if not table.is_expired(day)]
    conformed_df = conform_to_schema(clean_for_store(anomalies), ANOMALIES_BY_ARRIVAL)
    active_df = conformed_df.withColumn(DAY, F.col("arrival_date")).filter(
        F.col(DAY).isin(active_days)
    )
    with cached(
        active_df.join(table.read(active_days), list(DELIVERY_KEY), "left_anti")
    ) as new_df:
        count = new_df.count()
        if count:
            table.append(new_df, uuid.uuid4().hex, apart=["batch_id"])
    return count
