"""Jobs that fit and apply models on archived offers."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.functions.labels import has_invalid_price
from offermill.functions.times import utc_date
from offermill.models.fault_classifier import FaultClassifier, precision_and_recall
from offermill.models.holdout import mark_held_out
from offermill.models.price_bands import compute_sigma_clipped_bands
from offermill.models.price_factors import backfit_factors
from offermill.models.price_model import PriceModel, compute_price_errors
from offermill.models.price_outliers import score_prices
from offermill.sources.tables import read_table
from offermill.workspace import new_scratch_path

log = logging.getLogger(__name__)


def price_bands_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's normal price range by sigma clipping until no outliers remain."""
    return compute_sigma_clipped_bands(read_table(spark, data_dir, "offer_archive"))


def price_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each marketplace and each hour of the day on prices."""
    return backfit_factors(read_table(spark, data_dir, "offer_archive"))


def price_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier score for each price without using labels or the catalog."""
    offers = read_table(spark, data_dir, "offer_archive")
    scored_offers = score_prices(
        offers.select("row_id", "product_id", "category", "price_rub")
    )
    return scored_offers.select("row_id", "product_id", "price_rub", "score")


def fault_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a fault classifier and predict every offer's fault type with the saved model.

    Precision and recall on the holdout set (the last two days) are written to ``<output>/report``.
    """
    path = output or new_scratch_path(spark, "fault-classifier")
    offers = mark_held_out(read_table(spark, data_dir, "offer_archive"))
    catalog = read_table(spark, data_dir, "product_catalog")
    FaultClassifier.fit(offers.filter("NOT held_out"), catalog).save(
        spark, f"{path}/model"
    )
    predictions = FaultClassifier.load(spark, f"{path}/model").predict(offers, catalog)
    _log_holdout_report(precision_and_recall(predictions.filter("held_out")), path)
    return predictions.select(
        "row_id", "data_quality", "held_out", "predicted", "confidence"
    )


def price_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a price model and predict every labeled offer's price with the saved model.

    The error on the holdout set (the last two days) is written to ``<output>/report``, along with
    the error of a category-median baseline.
    """
    path = output or new_scratch_path(spark, "price-model")
    offers = mark_held_out(read_table(spark, data_dir, "offer_archive"))
    catalog = read_table(spark, data_dir, "product_catalog")
    PriceModel.fit(offers.filter("NOT held_out"), catalog).save(f"{path}/model")
    labeled_offers = offers.filter(F.isnotnull("data_quality"))
    predictions = PriceModel.load(spark, f"{path}/model").predict(
        labeled_offers, catalog
    )
    _log_holdout_report(compute_price_errors(predictions.filter("held_out")), path)
    return predictions.select("row_id", "price_rub", "held_out", "predicted_price")


def hidden_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue of offers with missing or invalid prices, by arrival date and label.

    The price model is trained on all valid offers. Every offer without a usable price is included;
    unlabeled offers form their own group.
    """
    offers = read_table(spark, data_dir, "offer_archive")
    catalog = read_table(spark, data_dir, "product_catalog")
    return (
        PriceModel.fit(offers, catalog)
        .predict(offers.filter(has_invalid_price()), catalog)
        .groupBy(utc_date("received_at").alias("date"), "data_quality")
        .agg(
            F.count("*").alias("offers"),
            F.sum("predicted_price").alias("estimated_revenue"),
        )
    )


def _log_holdout_report(metrics: DataFrame, path: str) -> None:
    metrics.write.json(f"{path}/report")
    if log.isEnabledFor(logging.INFO):
        for (line,) in metrics.sparkSession.read.text(
            f"{path}/report"
        ).toLocalIterator():
            log.info("held out: %s", line)
