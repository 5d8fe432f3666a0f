"""Per-key aggregates for joining back to skewed data, where one key may have a third of all rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_by_key(df: DataFrame, key: str, **aggregations: Column) -> DataFrame:
    """Return one row of aggregates per value of the integer ``key``, for joining back on that key.

    Partial aggregation within each task handles hot keys. In the join, Spark's skew optimization
    splits a hot key's rows across tasks, but only if both sides come directly from a shuffle. The
    key is therefore recomputed with a no-op XOR, which hides this side's existing partitioning.
    """
    aggregated = df.groupBy(key).agg(
        *[agg_expr.alias(name) for name, agg_expr in aggregations.items()]
    )
    return aggregated.withColumn(key, F.col(key).bitwiseXOR(0))
