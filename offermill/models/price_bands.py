"""Estimate each product's normal price range by sigma clipping its log prices.

Each pass drops prices more than three standard deviations from the mean of the remaining prices.
The offers are scanned once and aggregated to a count per product and price. Products with few
distinct prices are clipped to completion within a single row, using array functions; the rest are
clipped together, with one aggregation per pass. Both strategies give the same result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.workspace import materialize

MAX_PASSES = 20
_DEVIATIONS, _SLACK = 3, 1e-9


def compute_sigma_clipped_bands(
    offers: DataFrame, max_prices_in_row: int = 20_000
) -> DataFrame:
    """Return, per product, the kept and dropped row counts, the number of passes that dropped
    rows, and the minimum, maximum and geometric mean of the kept prices."""
    prices = materialize(
        offers.filter("product_id IS NOT NULL AND price_rub > 0")
        .groupBy("product_id", "price_rub")
        .agg(F.count("*").alias("rows"))
    ).withColumn("value", F.ln("price_rub"))
    high_cardinality = (
        prices.groupBy("product_id").count().filter(F.col("count") > max_prices_in_row)
    )
    if high_cardinality.isEmpty():
        return _summarize_bands(_clip_in_row(prices))
    in_row_df = _clip_in_row(prices.join(high_cardinality, "product_id", "left_anti"))
    iterative_df = _clip_iteratively(
        prices.join(high_cardinality, "product_id", "left_semi")
    )
    return _summarize_bands(in_row_df).unionByName(_summarize_bands(iterative_df))


def _clip_in_row(prices: DataFrame) -> DataFrame:
    def weighted_mean(kept: Column, term: Callable[[Column], Column]) -> Column:
        total = F.aggregate(
            kept, F.lit(0.0), lambda acc, p: acc + p["rows"] * term(p["value"])
        )
        return total / F.aggregate(kept, F.lit(0.0), lambda acc, p: acc + p["rows"])

    def drop_outliers(kept: Column, mean: Column) -> Column:
        variance = weighted_mean(kept, lambda value: F.pow(value - mean, 2))
        return _let(
            _clip_radius(variance),
            lambda radius: F.filter(
                kept, lambda price: F.abs(price["value"] - mean) <= radius
            ),
        )

    def run_pass(state: Column, pass_index: Column) -> Column:
        kept, passes = state["kept"], state["passes"]

        def next_state(inliers: Column) -> Column:
            dropped_any = (F.size(inliers) < F.size(kept)).cast("int")
            return F.struct(
                inliers.alias("kept"), (passes + dropped_any).alias("passes")
            )

        inliers = _let(
            weighted_mean(kept, lambda value: value),
            lambda mean: drop_outliers(kept, mean),
        )
        return F.when(passes < pass_index, state).otherwise(_let(inliers, next_state))

    products = prices.groupBy("product_id").agg(
        F.sum("rows").alias("total"),
        F.collect_list(F.struct("price_rub", "rows", "value")).alias("kept"),
    )
    initial_state = F.struct("kept", F.lit(0).alias("passes"))
    pass_indices = F.sequence(F.lit(0), F.lit(MAX_PASSES - 1))
    # Unpack the state with ``inline`` so that Spark does not recompute it for each field.
    clipped = F.inline(F.array(F.aggregate(pass_indices, initial_state, run_pass)))
    return products.select("product_id", "total", clipped).select(
        "product_id", "total", "passes", F.inline("kept")
    )


def _clip_iteratively(prices: DataFrame) -> DataFrame:
    def filter_to_bands(bands: DataFrame) -> DataFrame:
        return prices.join(bands, "product_id").filter("value BETWEEN low AND high")

    bands = prices.groupBy("product_id").agg(
        F.sum("rows").alias("total"),
        F.lit(0).alias("passes"),
        _weighted_mean(F.col("value")).alias("center"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    # Center on the previous mean to keep the variance numerically stable for nearly equal prices.
    offset = F.col("value") - F.col("center")
    for pass_index in range(MAX_PASSES):
        moments = (
            filter_to_bands(bands)
            .groupBy("product_id", "total", "passes", "center")
            .agg(
                (F.col("center") + _weighted_mean(offset)).alias("mean"),
                _clip_radius(
                    _weighted_mean(offset * offset) - F.pow(_weighted_mean(offset), 2)
                ).alias("reach"),
                F.min("value").alias("low"),
                F.max("value").alias("high"),
            )
        )
        bands = materialize(
            moments.selectExpr(
                "product_id",
                "total",
                "passes + int(low < mean - reach OR high > mean + reach) AS passes",
                "mean AS center",
                "greatest(low, mean - reach) AS low",
                "least(high, mean + reach) AS high",
            )
        )
        if bands.filter(F.col("passes") > pass_index).isEmpty():
            break
    return filter_to_bands(bands)


def _summarize_bands(inliers: DataFrame) -> DataFrame:
    return inliers.groupBy("product_id").agg(
        F.sum("rows").alias("kept"),
        (F.max("total") - F.sum("rows")).alias("dropped"),
        F.max("passes").alias("rounds"),
        F.min("price_rub").alias("low_price"),
        F.max("price_rub").alias("high_price"),
        F.exp(_weighted_mean(F.col("value"))).alias("typical_price"),
    )


def _weighted_mean(term: Column) -> Column:
    return F.sum(F.col("rows") * term) / F.sum("rows")


def _clip_radius(variance: Column) -> Column:
    return F.sqrt(F.greatest(variance, F.lit(0.0))) * _DEVIATIONS + _SLACK


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of at every reference."""
    return F.transform(F.array(value), body)[0]
