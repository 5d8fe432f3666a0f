"""Predict an offer's price from its other fields.

Log price is modelled as a product base plus marketplace and hour effects. Every term is a median,
which makes it robust to extreme prices mislabelled as normal, and is shrunk towards a prior, more
strongly for small samples. The model is stored as a table with one row per term, so it scales to
any number of products.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.functions.labels import has_valid_price
from offermill.functions.times import utc_hour
from offermill.models.quartiles import SCHEMA, attach_quartiles, compute_quartiles
from offermill.workspace import materialize

# Prior weights, expressed as pseudo-counts of offers.
_CATALOG_WEIGHT = 10.0
_CATEGORY_WEIGHT = 0.1
_NO_EFFECT_WEIGHT = 50.0


@dataclass(frozen=True)
class PriceModel:
    terms: DataFrame

    @classmethod
    def fit(cls, offers: DataFrame, catalog: DataFrame) -> "PriceModel":
        """Fit the model on offers with a valid price."""
        valid_offers = offers.filter(has_valid_price())
        base_terms = materialize(
            compute_quartiles(valid_offers, F.ln("price_rub"), _base_levels())
        )
        residual = F.ln("price_rub") - F.col("base")
        effects = compute_quartiles(
            _add_baseline(valid_offers, base_terms, catalog), residual, _effect_levels()
        )
        return cls(base_terms.unionByName(materialize(effects)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        return cls(spark.read.schema(SCHEMA).parquet(path))

    def save(self, path: str) -> None:
        self.terms.write.parquet(path)

    def predict(self, offers: DataFrame, catalog: DataFrame) -> DataFrame:
        """Add ``predicted_price``, and the category median as ``baseline_price``.

        Both are null only if the training set was empty.
        """
        base_df = _add_baseline(offers, self.terms, catalog)
        effects_df = attach_quartiles(base_df, self.terms, _effect_levels())
        offset = F.col("offset.median")
        log_price = F.col("base") + offset
        for level in ("by_marketplace", "by_hour"):
            log_price += (
                _shrink_to_prior(level, offset, F.lit(_NO_EFFECT_WEIGHT)) - offset
            )
        return effects_df.select(
            *offers.columns,
            F.exp(log_price).alias("predicted_price"),
            F.exp(_category_median()).alias("baseline_price"),
        )


def compute_price_errors(predictions: DataFrame) -> DataFrame:
    """Compute the median relative error of the model and the baseline, over valid prices."""

    def median_relative_error(estimate_col: str) -> Column:
        return F.percentile_approx(
            F.expr(f"abs({estimate_col} - price_rub) / price_rub"), 0.5
        )

    return predictions.filter(has_valid_price()).agg(
        F.count("*").alias("offers"),
        median_relative_error("predicted_price").alias("model_error"),
        median_relative_error("baseline_price").alias("baseline_error"),
    )


def _add_baseline(offers: DataFrame, terms: DataFrame, catalog: DataFrame) -> DataFrame:
    catalog_prices = catalog.selectExpr(
        "product_id", "ln((double(price_range[0]) + price_range[1]) / 2) AS listed"
    )
    prior = F.coalesce("listed", _category_median())
    weight = F.when(F.isnull("listed"), _CATEGORY_WEIGHT).otherwise(_CATALOG_WEIGHT)
    df = attach_quartiles(
        offers.join(catalog_prices, "product_id", "left"), terms, _base_levels()
    )
    return df.withColumn("base", _shrink_to_prior("by_product", prior, weight))


def _shrink_to_prior(level: str, prior: Column, weight: Column) -> Column:
    row_count = F.col(f"{level}.rows")
    median = F.col(f"{level}.median")
    return F.coalesce(
        (row_count * median + weight * prior) / (row_count + weight), prior
    )


def _category_median() -> Column:
    return F.coalesce("by_category.median", "overall.median")


def _base_levels() -> dict[str, Column | None]:
    return {
        "by_product": F.col("product_id"),
        "by_category": F.col("category"),
        "overall": None,
    }


def _effect_levels() -> dict[str, Column | None]:
    return {
        "by_marketplace": F.col("marketplace"),
        "by_hour": utc_hour("event_ts"),
        "offset": None,
    }
