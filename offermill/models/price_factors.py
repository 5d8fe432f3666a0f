"""Estimate marketplace and hour-of-day effects on price, controlling for product mix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.functions.labels import has_valid_price
from offermill.functions.times import utc_hour
from offermill.workspace import cached, materialize

_GRID_COLUMNS = ["marketplace", "hour"]


def backfit_factors(
    offers: DataFrame, passes: int = 10, max_small_grid: int = 10_000
) -> DataFrame:
    """Backfit log price as the sum of product, marketplace and UTC hour effects.

    Each pass updates the product, marketplace and hour effects in turn, setting each to the mean
    residual of the other two. Means need only counts and sums, so the offers are scanned once and
    the passes run on pre-aggregated cells, at most 24 per product and marketplace.

    A small marketplace-by-hour grid is broadcast to avoid shuffling the cells. A grid of more than
    ``max_small_grid`` rows uses a shuffle join.
    """
    cells = (
        offers.filter(has_valid_price())
        .filter(
            "product_id IS NOT NULL AND marketplace IS NOT NULL AND event_ts IS NOT NULL"
        )
        .groupBy("product_id", "marketplace", utc_hour("event_ts").alias("hour"))
        .agg(F.count("*").alias("offers"), F.sum(F.ln("price_rub")).alias("total"))
        .repartition("product_id")
    )
    with cached(cells):
        grid = cells.groupBy(*_GRID_COLUMNS).agg(
            F.sum("offers").alias("offers"),
            F.lit(0.0).alias("market_effect"),
            F.lit(0.0).alias("hour_effect"),
        )
        is_small = grid.count() <= max_small_grid
        for _ in range(passes):
            grid = materialize(_run_backfit_pass(cells, grid, is_small))

    def aggregate_factors(kind: str, key: Column, effect_col: str) -> DataFrame:
        return grid.groupBy(
            F.lit(kind).alias("factor_kind"), key.alias("factor_key")
        ).agg(F.sum("offers").alias("offers"), F.exp(F.max(effect_col)).alias("factor"))

    market_factors = aggregate_factors(
        "marketplace", F.col("marketplace"), "market_effect"
    )
    return market_factors.unionByName(
        aggregate_factors("hour", F.format_string("%02d", "hour"), "hour_effect")
    )


def _run_backfit_pass(cells: DataFrame, grid: DataFrame, is_small: bool) -> DataFrame:
    """Run one backfitting pass and return the grid with updated marketplace and hour effects."""
    effects = grid.drop("offers")
    sums = (
        cells.join(F.broadcast(effects) if is_small else effects, _GRID_COLUMNS)
        .withColumn(
            "product_effect",
            _mean_residual("market_effect + hour_effect", "product_id"),
        )
        .withColumn("total", F.expr("total - offers * product_effect"))
        .groupBy(*_GRID_COLUMNS, "hour_effect")
        .agg(F.sum("offers").alias("offers"), F.sum("total").alias("total"))
    )
    return (
        (sums.coalesce(1) if is_small else sums)
        .withColumn("market_effect", _mean_residual("hour_effect", "marketplace"))
        .withColumn("hour_effect", _mean_residual("market_effect", "hour"))
        .drop("total")
    )


def _mean_residual(effects_sql: str, partition_col: str) -> Column:
    """Return the partition's mean log price per offer after subtracting the given effects."""
    over_clause = f"OVER (PARTITION BY {partition_col})"
    return F.expr(
        f"sum(total - offers * ({effects_sql})) {over_clause} / sum(offers) {over_clause}"
    )
