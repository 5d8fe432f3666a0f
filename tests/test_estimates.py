"""Test sketches against exact results, and models against brute-force references or holdout data."""

import math
import shutil
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from offermill.models.fault_classifier import FaultClassifier
from offermill.models.holdout import mark_held_out
from offermill.models.price_bands import compute_sigma_clipped_bands
from offermill.models.price_factors import backfit_factors
from offermill.models.price_model import PriceModel
from offermill.models.price_outliers import score_prices
from offermill.models.quartiles import attach_quartiles, compute_quartiles
from offermill.operators.summaries import QUANTILES
from offermill.plans import load_equivalent_sql, learning, reports
from offermill.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    index_by,
    create_df,
    collect_rows,
    read_table_rows,
)


def get_normal_offers(data_dir):
    return [
        row
        for row in read_table_rows(data_dir, "offer_archive")
        if row["data_quality"] == "normal"
    ]


def get_valid_offers(data_dir):
    return [row for row in get_normal_offers(data_dir) if (row["price_rub"] or 0) > 0]


def get_holdout_ids(data_dir) -> set[int]:
    offers = read_table_rows(data_dir, "offer_archive")
    days = {row["row_id"]: row["received_at"].date() for row in offers}
    last_day = max(days.values(), default=None)
    return {
        row_id for row_id, day in days.items() if last_day - day <= timedelta(days=1)
    }


def write_modified_holdout(spark, data_dir, output_dir, column, value) -> str:
    offers = mark_held_out(read_table(spark, data_dir, "offer_archive"))
    modified_df = offers.withColumn(
        column, F.when(F.col("held_out"), value).otherwise(F.col(column))
    )
    modified_df.repartition(3).write.parquet(f"{output_dir}/offer_archive.parquet")
    shutil.copyfile(
        f"{data_dir}/product_catalog.parquet", f"{output_dir}/product_catalog.parquet"
    )
    return str(output_dir)


def test_session_estimates_are_within_tolerance_at_every_rollup_level(spark, data_dir):
    groups = defaultdict(list)
    for row in get_normal_offers(data_dir):
        if event_ts := row["event_ts"]:
            key = [row["category"], event_ts.date(), event_ts.hour]
            for depth, level in enumerate(["total", "category", "day", "hour"]):
                groups[level, *key[:depth], *[None] * (3 - depth)].append(
                    row["session_id"]
                )
    for row in collect_rows(reports.unique_sessions(spark, data_dir)):
        *key, offer_count, estimate = row.values()
        sessions = groups.pop(tuple(key))
        exact_count = len(set(sessions) - {None})
        assert offer_count == len(sessions)
        assert abs(estimate - exact_count) <= exact_count / 10
    assert not groups


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in get_normal_offers(data_dir):
        if row["price_rub"] is not None:
            groups[row["category"]].append(row["price_rub"])
    for row in collect_rows(reports.price_quantiles(spark, data_dir)):
        prices = sorted(groups.pop(row["category"]))
        n, tolerance = len(prices), len(prices) / 1000 + 1
        assert (row["offers"], row["min_price"], row["max_price"]) == (
            n,
            prices[0],
            prices[-1],
        )
        for name, quantile in QUANTILES.items():
            ranks = range(
                bisect_left(prices, row[name]) + 1, bisect_right(prices, row[name]) + 1
            )
            assert any(abs(rank - quantile * n) <= tolerance for rank in ranks)
    assert not groups


@pytest.mark.parametrize("max_prices_in_row", [0, 20])
def test_multi_pass_and_in_row_sigma_clipping_match_sql(
    spark, awkward_dir, max_prices_in_row
):
    bands = compute_sigma_clipped_bands(
        read_table(spark, awkward_dir, "offer_archive"), max_prices_in_row
    )
    assert_matches_sql(bands, awkward_dir, load_equivalent_sql("price_bands_clipped"))


def clip(prices: list[int]) -> tuple[int, int]:
    """Sigma-clip log prices and return (retained count, number of passes that dropped outliers)."""
    log_prices = [math.log(price) for price in prices]
    for passes in range(20):
        mean, threshold = (
            statistics.fmean(log_prices),
            3 * statistics.pstdev(log_prices) + 1e-9,
        )
        inliers = [value for value in log_prices if abs(value - mean) <= threshold]
        if inliers == log_prices:
            return len(inliers), passes
        log_prices = inliers
    return len(log_prices), 20


@pytest.mark.parametrize("max_prices_in_row", [0, 1000])
def test_sigma_clipping_edge_cases(spark, max_prices_in_row):
    products = {
        "single": [7],
        "exactly three deviations": [10**9] * 9 + [10**9 + 1],
        "peels forever": [10**9] * 9
        + [round(10**9 * math.exp(-9 / 2.6**n)) for n in range(23)],
    }
    assert clip(products["peels forever"])[1] == 20
    rows = [(name, price) for name, prices in products.items() for price in prices]
    offers = create_df(spark, rows, "product_id string, price_rub int")
    bands = index_by(
        "product_id",
        collect_rows(compute_sigma_clipped_bands(offers, max_prices_in_row)),
    )
    for name, prices in products.items():
        assert (bands[name]["kept"], bands[name]["rounds"]) == clip(prices)


def compute_backfit_factors(data_dir) -> list[dict]:
    rows = [
        (
            (row["product_id"], row["marketplace"], f"{row['event_ts']:%H}"),
            math.log(row["price_rub"]),
        )
        for row in get_valid_offers(data_dir)
        if None not in (row["product_id"], row["marketplace"], row["event_ts"])
    ]
    effects = [defaultdict(float) for _ in range(3)]
    for term in [0, 1, 2] * 10:
        residuals = defaultdict(list)
        for keys, log_price in rows:
            other_effects = sum(
                effects[other][keys[other]] for other in range(3) if other != term
            )
            residuals[keys[term]].append(log_price - other_effects)
        effects[term] = {
            key: statistics.fmean(values) for key, values in residuals.items()
        }
    return [
        dict(
            factor_kind=kind,
            factor_key=key,
            offers=count,
            factor=math.exp(effects[term][key]),
        )
        for term, kind in [(1, "marketplace"), (2, "hour")]
        for key, count in Counter(keys[term] for keys, _ in rows).items()
    ]


def test_price_factors_match_reference_backfitting(spark, data_dir):
    assert_same_rows(
        collect_rows(learning.price_factors(spark, data_dir)),
        compute_backfit_factors(data_dir),
    )


def test_price_factors_with_grid_too_large_to_broadcast(spark, awkward_dir):
    factors = backfit_factors(
        read_table(spark, awkward_dir, "offer_archive"), max_small_grid=0
    )
    assert_same_rows(collect_rows(factors), compute_backfit_factors(awkward_dir))


def test_every_price_has_finite_outlier_score(spark, data_dir):
    scored_rows = index_by(
        "row_id", collect_rows(learning.price_outlier_scores(spark, data_dir))
    )
    offers = read_table_rows(data_dir, "offer_archive")
    assert scored_rows.keys() == {
        row["row_id"] for row in offers if row["price_rub"] is not None
    }
    assert all(math.isfinite(row["score"]) for row in scored_rows.values())


def test_outlier_score_is_finite_without_positive_prices(spark):
    schema = "product_id string, category string, price_rub int"
    offers = create_df(spark, [(None, None, -5)], schema)
    assert math.isfinite(score_prices(offers).first()["score"])


@pytest.mark.parametrize("fault", ["huge_price", "negative_price"])
def test_invalid_prices_score_higher_than_normal_prices(spark, typical_dir, fault):
    offers = index_by("row_id", read_table_rows(typical_dir, "offer_archive"))
    scores = defaultdict(list)
    for row in collect_rows(learning.price_outlier_scores(spark, typical_dir)):
        scores[offers[row["row_id"]]["data_quality"]].append(row["score"])
    normal_scores = sorted(scores["normal"])
    mean_rank = statistics.fmean(
        bisect_left(normal_scores, score) for score in scores[fault]
    )
    assert mean_rank > 0.98 * len(normal_scores)


def test_classifier_assigns_every_offer_a_label_seen_in_training(spark, data_dir):
    rows = collect_rows(learning.fault_classifier(spark, data_dir))
    assert (
        index_by("row_id", rows).keys()
        == index_by("row_id", read_table_rows(data_dir, "offer_archive")).keys()
    )
    assert {row["row_id"] for row in rows if row["held_out"]} == get_holdout_ids(
        data_dir
    )
    training_labels = {row["data_quality"] for row in rows if not row["held_out"]} - {
        None
    }
    assert all(
        row["predicted"] in training_labels and 0 <= row["confidence"] <= 1
        for row in rows
    )


def test_classifier_beats_majority_baseline_without_label_leakage(
    spark, typical_dir, tmp_path
):
    predictions = learning.fault_classifier(spark, typical_dir, f"{tmp_path}/job")
    holdout_rows = collect_rows(
        predictions.filter("held_out AND data_quality IS NOT NULL")
    )
    error_count = sum(row["predicted"] != row["data_quality"] for row in holdout_rows)
    assert (
        error_count <= sum(row["data_quality"] != "normal" for row in holdout_rows) / 8
    )

    for report_row in collect_rows(spark.read.json(f"{tmp_path}/job/report")):
        for metric, column in [("precision", "predicted"), ("recall", "data_quality")]:
            label_rows = [
                row for row in holdout_rows if row[column] == report_row["label"]
            ]
            correct = [row["predicted"] == row["data_quality"] for row in label_rows]
            assert report_row[metric] == (
                pytest.approx(statistics.fmean(correct)) if correct else None
            )

    modified_dir = write_modified_holdout(
        spark, typical_dir, tmp_path, "data_quality", "other"
    )
    rerun_df = learning.fault_classifier(spark, modified_dir)
    assert_same_rows(
        collect_rows(rerun_df.drop("data_quality")),
        collect_rows(predictions.drop("data_quality")),
    )


def test_models_handle_empty_training_data(spark, small_dir):
    offers = read_table(spark, small_dir, "offer_archive")
    catalog = read_table(spark, small_dir, "product_catalog")
    label_predictions = FaultClassifier.fit(offers.limit(0), catalog).predict(
        offers, catalog
    )
    price_predictions = PriceModel.fit(offers.limit(0), catalog).predict(
        offers, catalog
    )
    assert {row["predicted"] for row in collect_rows(label_predictions)} == {"normal"}
    assert {row["predicted_price"] for row in collect_rows(price_predictions)} == {None}


def test_every_labelled_offer_has_positive_predicted_price(spark, data_dir):
    rows = index_by("row_id", collect_rows(learning.price_model(spark, data_dir)))
    offers = read_table_rows(data_dir, "offer_archive")
    assert rows.keys() == {
        row["row_id"] for row in offers if row["data_quality"] is not None
    }
    holdout_ids = get_holdout_ids(data_dir)
    assert all(
        row["held_out"] == (row_id in holdout_ids) for row_id, row in rows.items()
    )
    assert all(0 < row["predicted_price"] < math.inf for row in rows.values())


def test_price_model_halves_category_median_baseline_error(
    spark, typical_dir, tmp_path
):
    predictions = learning.price_model(spark, typical_dir, f"{tmp_path}/job")
    rows = index_by("row_id", collect_rows(predictions))
    holdout_ids = get_holdout_ids(typical_dir)
    training_prices = defaultdict(list)
    for offer in get_valid_offers(typical_dir):
        if offer["row_id"] not in holdout_ids:
            for category in {None, offer["category"]}:
                training_prices[category].append(offer["price_rub"])
    medians = {
        category: statistics.median(values)
        for category, values in training_prices.items()
    }
    holdout_offers = [
        offer
        for offer in get_valid_offers(typical_dir)
        if offer["row_id"] in holdout_ids
    ]

    def compute_median_relative_error(predict):
        return statistics.median(
            abs(predict(offer) / offer["price_rub"] - 1) for offer in holdout_offers
        )

    model_error = compute_median_relative_error(
        lambda offer: rows[offer["row_id"]]["predicted_price"]
    )
    baseline_error = compute_median_relative_error(
        lambda offer: medians.get(offer["category"], medians[None])
    )
    assert model_error <= baseline_error / 2
    expected = {
        "offers": len(holdout_offers),
        "model_error": model_error,
        "baseline_error": baseline_error,
    }
    assert collect_rows(spark.read.json(f"{tmp_path}/job/report")) == [
        pytest.approx(expected, rel=0.02)
    ]

    modified_dir = write_modified_holdout(spark, typical_dir, tmp_path, "price_rub", 1)
    rerun_df = learning.price_model(spark, modified_dir)
    assert_same_rows(
        collect_rows(rerun_df.drop("price_rub")),
        collect_rows(predictions.drop("price_rub")),
    )


def test_hidden_revenue_recovers_negated_prices(spark, large_dir):
    offers = read_table_rows(large_dir, "offer_archive")
    negated_prices = [
        row["price_rub"] or 0
        for row in offers
        if row["data_quality"] == "negative_price"
    ]
    revenue_df = learning.hidden_revenue(spark, large_dir)
    daily_rows = collect_rows(revenue_df.filter("data_quality = 'negative_price'"))
    assert sum(row["offers"] for row in daily_rows) == len(negated_prices)
    assert sum(row["estimated_revenue"] for row in daily_rows) == pytest.approx(
        -sum(negated_prices), rel=0.05
    )


def test_hidden_revenue_counts_every_invalid_price_in_two_day_archive(
    spark, typical_dir, tmp_path
):
    holdout_df = mark_held_out(read_table(spark, typical_dir, "offer_archive")).filter(
        "held_out"
    )
    holdout_df.write.parquet(f"{tmp_path}/offer_archive.parquet")
    shutil.copyfile(
        f"{typical_dir}/product_catalog.parquet", f"{tmp_path}/product_catalog.parquet"
    )
    expected_counts = Counter(
        (row["received_at"].date(), row["data_quality"])
        for row in collect_rows(holdout_df)
        if row["price_rub"] is None
        or row["data_quality"] in ("negative_price", "huge_price")
    )
    actual = collect_rows(learning.hidden_revenue(spark, str(tmp_path)))
    assert {
        (row["date"], row["data_quality"]): row["offers"] for row in actual
    } == expected_counts
    assert None in {label for _, label in expected_counts}
    assert all(row["estimated_revenue"] > 0 for row in actual)


def test_classifier_learns_rare_label_and_enforces_max_labels(spark, typical_dir):
    offers = read_table(spark, typical_dir, "offer_archive")
    catalog = read_table(spark, typical_dir, "product_catalog")
    synthetic_label = F.concat(
        F.lit("label "), (F.monotonically_increasing_id() % 149).cast("string")
    )
    common_df = offers.filter("data_quality = 'normal'").withColumn(
        "data_quality", synthetic_label
    )
    rare_df = (
        offers.filter("data_quality = 'huge_price'")
        .join(catalog, "product_id", "semi")
        .limit(9)
    )
    model = FaultClassifier.fit(common_df.unionByName(rare_df), catalog)
    assert len(model.labels) == 150 and model.labels[-1] == "huge_price"
    assert "huge_price" in {
        row["predicted"] for row in collect_rows(model.predict(rare_df, catalog))
    }
    with pytest.raises(ValueError, match="more than 100 different labels"):
        FaultClassifier.fit(common_df, catalog, max_labels=100)


def test_quartiles_shuffle_join_matches_broadcast_join(spark, small_dir):
    offers = read_table(spark, small_dir, "offer_archive").select(
        "row_id", "category", "price_rub"
    )
    levels = {"by_category": F.col("category")}
    quartiles = compute_quartiles(
        offers.filter("price_rub > 0"), F.ln("price_rub"), levels
    )
    shuffle_join_df = attach_quartiles(offers, quartiles, levels, max_broadcast_bytes=0)
    assert_same_rows(
        collect_rows(shuffle_join_df),
        collect_rows(attach_quartiles(offers, quartiles, levels)),
    )
