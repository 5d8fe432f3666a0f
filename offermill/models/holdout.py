"""Time-based train/test split."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.functions.times import DAY, periods_since_epoch


def mark_held_out(offers: DataFrame, days: int = 2) -> DataFrame:
    """Add ``held_out``, true for offers received in the table's last ``days`` UTC days.

    A time-based split mirrors production, where offers are newer than the training data.
    """
    last_day = (
        offers.agg(periods_since_epoch(F.max("received_at"), DAY)).first()[0] or 0
    )
    holdout_start = F.timestamp_micros(F.lit((last_day - days + 1) * DAY))
    return offers.withColumn("held_out", F.col("received_at") >= holdout_start)
