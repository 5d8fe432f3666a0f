"""Compute quartiles of log prices for several groupings in one pass.

Quartiles are read from a histogram whose bins each span 0.5% in price. Unlike a quantile sketch,
the result does not depend on task completion order. Each group has at most a few thousand bins,
regardless of its row count.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCHEMA = "level string, key string, rows bigint, low double, median double, high double"

MAX_BROADCAST_BYTES = 32 * 2**20

_BIN_WIDTH = 0.005
_ROW_OVERHEAD_BYTES = 80


def compute_quartiles(
    df: DataFrame, value: Column, levels: Mapping[str, Column | None]
) -> DataFrame:
    """Return one ``SCHEMA`` row per level and non-null key. A keyless level covers all rows."""
    groups = [
        F.struct(F.lit(level).alias("level"), _to_join_key(key).alias("key"))
        for level, key in levels.items()
    ]
    histogram = (
        df.select(F.rint(value / _BIN_WIDTH).alias("bin"), F.inline(F.array(*groups)))
        .filter(F.isnotnull("key"))
        .groupBy("level", "key", "bin")
        .count()
    )
    window = Window.partitionBy("level", "key")
    cdf = F.sum("count").over(window.orderBy("bin")) / F.sum("count").over(window)

    def quantile(probability: float) -> Column:
        return F.min(F.when(F.col("share") >= probability, F.col("bin"))) * _BIN_WIDTH

    return (
        histogram.withColumn("share", cdf)
        .groupBy("level", "key")
        .agg(
            F.sum("count").alias("rows"),
            quantile(0.25).alias("low"),
            quantile(0.5).alias("median"),
            quantile(0.75).alias("high"),
        )
    )


def attach_quartiles(
    df: DataFrame,
    quartiles: DataFrame,
    levels: Mapping[str, Column | None],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add a struct column per level with the quartiles of the row's group, or null if unmatched.

    Spark estimates a checkpointed table to be as large as its input, so each level of the
    materialized ``quartiles`` is measured explicitly. Small levels are broadcast to avoid shuffling
    ``df`` on hot keys. Large levels use a shuffle join, where Spark splits skewed partitions.
    """
    size_bytes = F.sum(F.octet_length("key") + _ROW_OVERHEAD_BYTES)
    bytes_by_level = dict(quartiles.groupBy("level").agg(size_bytes).collect())
    for level, key in levels.items():
        lookup_df = quartiles.filter(F.col("level") == level).select(
            F.col("key").alias("_key"),
            F.struct("rows", "low", "median", "high").alias(level),
        )
        if key is None:
            df = df.withColumn(level, lookup_df.select(level).scalar())
        else:
            if bytes_by_level.get(level, 0) <= max_broadcast_bytes:
                lookup_df = F.broadcast(lookup_df)
            df = (
                df.withColumn("_key", _to_join_key(key))
                .join(lookup_df, "_key", "left")
                .drop("_key")
            )
    return df


def _to_join_key(key: Column | None) -> Column:
    return F.lit("") if key is None else key.cast("string")
