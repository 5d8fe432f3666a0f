"""Generate slots (a 1-based counter and a timestamp) for test offers without an input table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.functions.labels import GAP_INTERVAL
from offermill.functions.times import SECOND


def generate_slots(
    spark: SparkSession, num_records: int, start: datetime, per_second: float = 1000
) -> DataFrame:
    """Generate just enough evenly spaced slots to leave ``num_records`` after gaps are dropped."""
    if num_records < 0 or per_second <= 0:
        raise ValueError("the count must be 0 or more, and the rate above 0")
    num_slots = num_records + max(num_records - 1, 0) // (GAP_INTERVAL - 1)
    elapsed_micros = F.floor((F.col("id") - 1) * (SECOND / per_second))
    clock = F.timestamp_micros(F.unix_micros(F.lit(start)) + elapsed_micros)
    return spark.range(1, num_slots + 1).select(
        F.col("id").alias("counter"), clock.alias("clock")
    )


def stream_slots(spark: SparkSession, per_second: int) -> DataFrame:
    """Stream slots with wall-clock timestamps. The counter resumes after a restart."""
    rate_df = spark.readStream.format("rate").option("rowsPerSecond", per_second).load()
    return rate_df.selectExpr("value + 1 AS counter", "timestamp AS clock")
