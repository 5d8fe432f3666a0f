"""Test the value ranges and distributions of synthetic offers, and how the producer sends them."""

import json
import math
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from offermill import producer
from offermill.faults.ground_truth import read_fault_log
from offermill.faults.profile import (
    DEFAULT_WEIGHTS,
    UNLABELLED_FAULTS,
    Fault,
    FaultProfile,
)
from offermill.faults.rules import set_columns
from offermill.functions.draws import SeededRandom
from offermill.operators import synthesis
from offermill.plans import generation
from offermill.sources.slots import generate_slots
from offermill.sources.tables import read_table
from tests.helpers import (
    assert_near,
    assert_uniform,
    index_by,
    collect_rows,
    read_table_rows,
)


def get_hourly_factor_range(hour: int) -> tuple[float, float]:
    return (0.95, 1.0) if hour < 6 else (1.0, 1.05) if hour >= 20 else (0.98, 1.02)


def assert_price_in_range(price: int, product: dict, slot_time: datetime) -> None:
    (low, high), (min_factor, max_factor) = product[
        "price_range"
    ], get_hourly_factor_range(slot_time.hour)
    assert math.floor(low * min_factor) <= price <= high * max_factor


def assert_stock_in_range(stock: int, product: dict) -> None:
    low, high = product["stock_range"]
    assert (
        (max(low - 10, 1) if product["category"] == "Гаджеты" else low) <= stock <= high
    )


def test_metadata(spark, data_dir):
    rows_by_counter = index_by(
        "counter", collect_rows(generation.stamp_metadata(spark, data_dir))
    )
    jitters = []
    for slot in read_table_rows(data_dir, "offer_slots"):
        row = rows_by_counter.pop(slot["counter"])
        assert row["record_id"] == "rec_" + str(slot["counter"]).zfill(8)
        assert (row["generation_time"], row["version"]) == (
            slot["clock"].isoformat(),
            "1.0",
        )
        jitters.append((row["timestamp"] - slot["clock"]).total_seconds())
    assert not rows_by_counter
    assert_uniform(jitters, range(-120, 121))


def test_products_are_sampled_uniformly(spark, large_dir):
    def get_product_key(row):
        return row["product_id"], row["product_name"], row["category"]

    rows = collect_rows(generation.attach_product(spark, large_dir))
    catalog = set(map(get_product_key, read_table_rows(large_dir, "product_catalog")))
    assert (
        index_by("counter", rows).keys()
        == index_by("counter", read_table_rows(large_dir, "offer_slots")).keys()
    )
    assert set(map(get_product_key, rows)) == catalog
    assert_uniform(map(get_product_key, rows), catalog)


def test_large_catalog_sampling_is_independent_of_row_order(spark):
    catalog = spark.range(20_000).selectExpr("concat('Я', hex(id)) AS product_id")
    slots = spark.range(1, 3001).toDF("counter")

    def sample_products(products):
        indexed_catalog = synthesis.IndexedCatalog(products)
        return index_by(
            "counter", collect_rows(synthesis.attach_product(slots, indexed_catalog))
        )

    assert len(sample_products(catalog)) == 3000
    assert sample_products(catalog) == sample_products(catalog.repartition(5))
    with pytest.raises(ValueError, match="empty"):
        synthesis.IndexedCatalog(catalog.limit(0))


def test_seller_field_distributions(spark, large_dir):
    rows = collect_rows(generation.attach_seller(spark, large_dir))
    lookup_rows = read_table_rows(large_dir, "pick_lists")
    for name in ("marketplace", "user_region"):
        options = [entry["pick"] for entry in lookup_rows if entry["list_name"] == name]
        assert_uniform([row[name] for row in rows], options)
    assert_uniform(
        [row["session_id"][:-3] for row in rows], [f"sess_{n}" for n in range(10, 100)]
    )
    rating_counts = Counter(row["seller_rating"] for row in rows)
    for probability, low, high in [(0.1, 20, 35), (0.9, 40, 50)]:
        for tenths in range(low, high + 1):
            bin_width = 0.5 if tenths in (low, high) else 1
            assert_near(
                rating_counts.pop(tenths / 10),
                len(rows) * probability * bin_width / (high - low),
            )
    assert not rating_counts


def test_prices_and_stock_follow_catalog_ranges(spark, data_dir):
    prices = index_by(
        "counter", collect_rows(generation.price_by_hour(spark, data_dir))
    )
    stocks = index_by(
        "counter", collect_rows(generation.stock_by_category(spark, data_dir))
    )
    catalog = index_by("product_id", read_table_rows(data_dir, "product_catalog"))
    for offer in read_table_rows(data_dir, "base_offers"):
        price_row = prices.pop(offer["counter"])
        stock_row = stocks.pop(offer["counter"])
        assert (
            price_row["factor_low"],
            price_row["factor_high"],
        ) == get_hourly_factor_range(offer["clock"].hour)
        if product := catalog.get(offer["product_id"]):
            assert_price_in_range(price_row["price_rub"], product, offer["clock"])
            assert_stock_in_range(stock_row["stock"], product)
            assert stock_row["fast_selling"] == (product["category"] == "Гаджеты")
        else:
            assert (price_row["price_rub"], stock_row["stock"]) == (None, None)
            assert stock_row["fast_selling"] is False
    assert not prices and not stocks


def test_price_and_stock_distributions(spark):
    def sample_column(operator, column, **values):
        constants = {name: F.lit(value) for name, value in values.items()}
        df = spark.range(30_000).toDF("counter").withColumns(constants)
        return [row[0] for row in operator(df).select(column).collect()]

    def generate_stock(df):
        return synthesis.generate_stock(df, "fast")

    night = datetime(2025, 1, 1, 5, 59, tzinfo=UTC)
    evening = datetime(2025, 1, 1, 20, tzinfo=UTC)
    generate_price = synthesis.generate_price
    discounted_prices = sample_column(
        generate_price, "price_rub", price_range=[1000, 1000], clock=night
    )
    assert_uniform(discounted_prices, range(950, 1000))
    assert_uniform(
        sample_column(generate_price, "price_rub", price_range=[1, 9], clock=evening),
        range(1, 10),
    )
    assert_uniform(
        sample_column(generate_stock, "stock", stock_range=[3, 7], category="slow"),
        range(3, 8),
    )
    assert_uniform(
        sample_column(generate_stock, "stock", stock_range=[11, 11], category="fast"),
        range(1, 12),
    )
    low_stock = sample_column(
        generate_stock, "stock", stock_range=[2, 2], category="fast"
    )
    assert_near(low_stock.count(1), len(low_stock) * 10 / 11)


def test_offers_are_complete_and_match_individual_generation_steps(spark, data_dir):
    offers = index_by("counter", collect_rows(generation.synth_events(spark, data_dir)))
    slots = index_by("counter", read_table_rows(data_dir, "offer_slots"))
    catalog = index_by("product_id", read_table_rows(data_dir, "product_catalog"))
    assert offers.keys() == slots.keys()
    for counter, offer in offers.items():
        assert None not in offer.values() and offer["data_quality"] == "normal"
        assert_price_in_range(
            offer["price_rub"], catalog[offer["product_id"]], slots[counter]["clock"]
        )
        assert_stock_in_range(offer["stock"], catalog[offer["product_id"]])
    for step in (
        generation.stamp_metadata,
        generation.attach_product,
        generation.attach_seller,
    ):
        for row in collect_rows(step(spark, data_dir).drop("clock")):
            assert row.items() <= offers[row["counter"]].items()


@pytest.mark.parametrize("count", [0, 1, 999, 1000, 1998, 1999])
def test_generated_slots_end_on_last_emitted_record(spark, count):
    slots = collect_rows(
        generate_slots(spark, count, datetime(2025, 1, 1, tzinfo=UTC), per_second=4)
    )
    assert sum(slot["counter"] % 1000 != 0 for slot in slots) == count
    if slots:
        assert slots[-1]["counter"] % 1000 != 0
        assert slots[-1]["clock"] == datetime(2025, 1, 1) + timedelta(
            seconds=(len(slots) - 1) / 4
        )


def to_sent_payload(offer: dict) -> dict:
    payload = {**offer, "timestamp": offer["timestamp"].isoformat()}
    payload["_metadata"] = {
        name: payload.pop(name) for name in ("generation_time", "version")
    }
    del payload["counter"]
    return payload


def test_producer_sends_each_offer_with_its_injected_fault(spark, data_dir, tmp_path):
    published_df = generation.generate_and_publish(spark, data_dir, str(tmp_path))
    results = index_by("counter", collect_rows(published_df))
    offers = index_by("counter", collect_rows(generation.synth_events(spark, data_dir)))
    fault_log = index_by(
        "counter", collect_rows(read_fault_log(spark, f"{tmp_path}/fault_log"))
    )
    assert results.keys() == offers.keys()
    faults = {
        counter: row["fault"]
        for counter, row in results.items()
        if row["fault"] != "normal"
    }
    assert {counter: entry["type"] for counter, entry in fault_log.items()} == faults
    for name, weight in DEFAULT_WEIGHTS.items():
        assert_near(Counter(faults.values())[name], len(results) * weight)

    expected_change_counts = {
        "normal": 0,
        "missing_fields": 3,
        "extra_quotes": 3,
        "null_values": 9,
    }
    last_normal = None
    for counter, row in sorted(results.items()):
        fault = row["fault"]
        assert (
            row["published"] == (counter % 1000 != 0) == (row["msg_value"] is not None)
        )
        if fault in ("data_gap", *UNLABELLED_FAULTS):
            assert row["msg_key"] is None and b"data_quality" not in (
                row["msg_value"] or b""
            )
            continue
        sent, original = json.loads(row["msg_value"].decode()), to_sent_payload(
            offers[counter]
        )
        assert sent["data_quality"] == fault
        assert row["msg_key"] == (sent.get("marketplace") or sent.get("product_id"))
        if fault == "duplicate":
            overrides = {
                "record_id": last_normal["record_id"] + "_dup",
                "data_quality": fault,
            }
            assert sent == last_normal | overrides
        else:
            changed_fields = {
                name for name in original if sent.get(name) != original[name]
            } - {"data_quality"}
            assert len(changed_fields) == expected_change_counts.get(fault, 1)
        if fault == "normal":
            last_normal = sent
        else:
            assert fault_log[counter]["record_id"] == sent["record_id"]


def test_cached_expressions_are_isolated_by_seed_and_sellers(spark):
    market = synthesis.Market.default(spark)
    slots = generate_slots(spark, 200, datetime(2025, 1, 1, tzinfo=UTC))

    def generate_offers(market, seed):
        offers_df = synthesis.synthesize_offers(slots, market, SeededRandom(seed=seed))
        return offers_df.orderBy("counter").toArrow().to_pydict()

    baseline = generate_offers(market, 1)
    reseeded = generate_offers(market, 2)
    other_seller_offers = generate_offers(
        replace(market, sellers=synthesis.Sellers(["Bazaar"], ["North"])), 1
    )
    assert generate_offers(market, 1) == baseline
    assert set(other_seller_offers["marketplace"]) == {"Bazaar"}
    for name in ("timestamp", "price_rub", "stock", "session_id"):
        assert reseeded[name] != baseline[name] == other_seller_offers[name]


def test_generator_accepts_custom_rules(spark):
    profile = FaultProfile((Fault("sold_out", 1.0, "zero_stock"),))
    rules = {"zero_stock": set_columns(stock="0")}
    generator = producer.Generator(
        synthesis.Market.default(spark), profile, custom_rules=rules
    )
    schedule = generator.schedule(
        generate_slots(spark, 50, datetime(2025, 1, 1, tzinfo=UTC))
    )
    records = generator.records(schedule).select("data_quality", "stock")
    assert Counter(map(tuple, records.collect())) == {("sold_out", 0): 50}


def test_producer_stops_at_requested_record_count(spark, typical_dir):
    rows = collect_rows(generation.generate_and_publish(spark, typical_dir, count=1200))
    assert Counter(row["published"] for row in rows) == {True: 1200, False: 1}
    assert generation.generate_and_publish(spark, typical_dir, count=0).isEmpty()


def test_exports_skip_only_payloads_unsupported_by_format(spark, data_dir):
    report = index_by(
        "file_format", collect_rows(generation.generate_export_files(spark, data_dir))
    )
    generator = generation.load_generator(spark, data_dir).at_rate(0.15)
    schedule = generator.schedule(read_table(spark, data_dir, "offer_slots"))
    fault_counts = Counter(
        row["fault"] for row in collect_rows(schedule) if row["counter"] % 1000
    )
    raw_count = fault_counts["binary_garbage"] + fault_counts["malformed_json"]
    assert_near(raw_count, fault_counts.total() * 0.15 / 6)
    skipped = {
        "jsonl": fault_counts["binary_garbage"],
        "csv": raw_count,
        "parquet": raw_count,
    }
    assert {name: tuple(row.values())[1:] for name, row in report.items()} == {
        name: (fault_counts.total(), fault_counts.total() - count, count)
        for name, count in skipped.items()
    }


@pytest.mark.parametrize("formats, rate", [(["csv"], 1.5), (["csv", "xml"], 0.1)])
def test_invalid_export_settings_raise_before_writing(
    spark, small_dir, tmp_path, formats, rate
):
    slots = read_table(spark, small_dir, "offer_slots")
    generator = generation.load_generator(spark, small_dir)
    with pytest.raises(ValueError):
        producer.generate_files(slots, generator, str(tmp_path), formats, rate)
    assert not list(tmp_path.iterdir())


def test_unknown_profile_raises(spark, small_dir):
    with pytest.raises(ValueError, match="defualt"):
        generation.load_generator(spark, small_dir, "defualt")
