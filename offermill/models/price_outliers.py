"""Unsupervised price outlier scoring that needs no labels or catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.models.quartiles import attach_quartiles, compute_quartiles
from offermill.workspace import materialize

# With fewer prices than this, a group's median may itself be the outlier.
_MIN_PRICES = 3

# Added to every spread, in log price, to avoid inflated scores for fixed-price products.
_MIN_SPREAD = 0.3


def score_prices(offers: DataFrame) -> DataFrame:
    """Add an outlier ``score`` to each priced offer: distance from the median divided by spread.

    Uses the product's median log price, falling back to the category or global median for rare
    products. The spread is the distance to the nearer quartile, which one-sided outliers cannot
    inflate. A signed log transform places negative prices far from all valid ones.
    """
    priced_offers = offers.filter(F.isnotnull("price_rub"))
    log_price = F.expr("signum(price_rub) * log1p(abs(double(price_rub)))")
    levels = {
        "by_product": F.col("product_id"),
        "by_category": F.col("category"),
        "overall": None,
    }
    quartiles = materialize(
        compute_quartiles(priced_offers.filter("price_rub > 0"), log_price, levels)
    )
    reliable_stats = [
        F.when(F.col(level)["rows"] >= _MIN_PRICES, F.col(level))
        for level in ("by_product", "by_category")
    ]
    spread = F.expr(
        "coalesce(least(usual.median - usual.low, usual.high - usual.median), 0)"
    )
    distance = F.abs(log_price - F.expr("coalesce(usual.median, 0)"))
    return (
        attach_quartiles(priced_offers, quartiles, levels)
        .withColumn("usual", F.coalesce(*reliable_stats, "overall"))
        .withColumn("score", distance / (spread + _MIN_SPREAD))
        .drop("usual", *levels)
    )
