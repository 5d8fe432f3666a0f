"""Test monitoring and repair operators against hand-computed results. All records are synthetic."""

import json
from datetime import datetime, timedelta

from offermill.operators import deliveries, reconciliation, repair
from offermill.sources.tables import SCHEMAS
from tests.helpers import create_df, collect_rows


def at(seconds: float) -> datetime:
    return datetime(2025, 3, 10) + timedelta(seconds=seconds)


def table(spark, name: str, columns: str, rows: list[tuple]):
    return create_df(
        spark, [dict(zip(columns.split(), row)) for row in rows], SCHEMAS[name]
    )


def topic(spark, *offers: tuple):
    payloads = [
        json.dumps(dict(zip(("record_id", "data_quality"), offer))) for offer in offers
    ]
    return table(
        spark, "topic_messages", "msg_value", [(text.encode(),) for text in payloads]
    )


def collect_sorted_tuples(df) -> list[tuple]:
    return sorted(tuple(row.values()) for row in collect_rows(df))


def build_send_log(spark):
    """Run 1 starts with a failure and has a duplicate entry and two outages; run 2 has one send."""
    entries = [
        (1, 0, False),
        (2, 1, True),
        (2, 1, True),
        (3, 2.5, True),
        (4, 2.5, False),
    ]
    entries += [(5, 3, False), (6, 4.5, True), (7, 10, True)]
    rows = [(1, counter, at(seconds), ok) for counter, seconds, ok in entries]
    return table(
        spark, "delivery_log", "run_id counter sent_at ok", [*rows, (2, 8, at(3), True)]
    )


def test_delivery_stats(spark):
    assert collect_sorted_tuples(
        deliveries.compute_delivery_stats(build_send_log(spark))
    ) == [
        (1, 4, 3, at(0), at(10), 10.0, 0.4, 4.0),
        (2, 1, 0, at(3), at(3), 0.0, 0.0, 1.0),
    ]


def test_running_throughput_measures_time_from_first_attempt(spark):
    throughput_df = deliveries.compute_running_throughput(
        build_send_log(spark), every=2
    )
    assert collect_sorted_tuples(throughput_df) == [
        (1, 2, 3, at(2.5), 0.8),
        (1, 4, 7, at(10), 0.4),
    ]


def test_outages_count_only_failures_strictly_within_interval(spark):
    outages_df = deliveries.detect_outages(build_send_log(spark))
    assert collect_sorted_tuples(outages_df) == [
        (1, 3, at(2.5), at(4.5), 2.0, 1),
        (1, 6, at(4.5), at(10), 5.5, 0),
    ]


def test_delivery_reconciliation_reports_each_discrepancy_type(spark):
    entries = [
        (1, "fine", True),
        (1, "fine", True),
        (2, "gone", True),
        (3, "lucky", False),
    ]
    entries += [(4, "twice", True), (5, "unsent", False), (6, None, True)]
    log = table(spark, "delivery_log", "counter record_id ok", entries)
    messages = topic(
        spark, ("fine",), ("lucky",), ("twice",), ("twice",), ("stray",), ()
    )
    assert collect_sorted_tuples(
        reconciliation.reconcile_deliveries(log, messages)
    ) == [
        ("gone", 1, 0, 0, "lost"),
        ("lucky", 0, 1, 1, "arrived_despite_error"),
        ("stray", 0, 0, 1, "unlogged"),
        ("twice", 1, 0, 2, "redelivered"),
    ]


def test_fault_reconciliation_joins_on_id_and_label_without_fanout(spark):
    entries = [
        (1, "x", "a"),
        (1, "x", "a"),
        (2, "x", "a"),
        (3, "x", "b"),
        (4, "x", "non_dict"),
    ]
    log = table(
        spark, "fault_log", "counter fault_type record_id", [*entries, (5, "gap", None)]
    )
    messages = topic(
        spark, *[("a", "x")] * 3, ("b", "y"), ("b", "normal"), ("non_dict", "x")
    )
    assert collect_sorted_tuples(reconciliation.reconcile_faults(log, messages)) == [
        ("gap", 1, 0, 0, 0, 0, 0),
        ("x", 4, 3, 2, 1, 4, 1),
        ("y", 0, 0, 0, 0, 1, 1),
    ]


def test_finds_record_id_gaps(spark):
    ids = ["rec_998", "rec_00000999", "rec_1001", "rec_1002_dup", "rec_3001"]
    gaps_df = reconciliation.find_record_id_gaps(topic(spark, *zip(ids)))
    assert collect_sorted_tuples(gaps_df) == [(1000, 1000, 1, 1), (1002, 3000, 1999, 2)]


def test_repair_offers_applies_each_rule(spark):
    columns = "row_id data_quality product_id product_name category price_rub event_ts received_at"
    rows = [
        (1, "negative_price", "p", "n", "c", -(2**31), at(0), at(1)),
        (2, "future_timestamp", "p", "n", "c", -5, at(999), at(1)),
        (3, "extra_quotes", "p", '""n""', 'c""', 5, at(0), at(1)),
        (4, "encoding_problem", "p", "\x01", "c", 5, at(0), at(1)),
        (5, "missing_fields", "p", "n", None, None, at(0), at(1)),
        (6, "missing_fields", "unlisted", None, "c", 5, at(0), at(1)),
        (7, "huge_price", "p", "n", "c", 5, at(0), at(1)),
    ]
    catalog = table(
        spark, "product_catalog", "product_id product_name category", [("p", "N", "C")]
    )
    repaired_df = repair.repair_offers(
        table(spark, "offer_archive", columns, rows), catalog
    )
    output_columns = (
        "row_id",
        "product_name",
        "category",
        "price_rub",
        "event_ts",
        "changed",
    )
    assert collect_sorted_tuples(repaired_df.select(*output_columns)) == [
        (1, "n", "c", 2**31, at(0), True),
        (2, "n", "c", -5, at(1), True),
        (3, '"n"', "c", 5, at(0), True),
        (4, "N", "c", 5, at(0), True),
        (5, "n", "C", None, at(0), True),
        (6, None, "c", 5, at(0), False),
    ]


def test_forward_fill_uses_last_valid_price_at_or_before_event_time(spark):
    rows = [
        (1, "normal", "p", None, at(0)),
        (2, "normal", "p", 10, at(5)),
        (3, "huge_price", "p", 9_000, at(5)),
        (4, "normal", "p", 20, at(5)),
        (5, "normal", "p", 0, at(6)),
        (6, None, "p", None, at(7.5)),
        (7, "normal", "other", 30, at(7)),
    ]
    columns = "row_id data_quality product_id price_rub event_ts"
    offers = table(spark, "offer_archive", columns, rows)
    filled_df = repair.forward_fill_prices(offers).drop("product_id", "event_ts")
    assert collect_sorted_tuples(filled_df) == [
        (1, None, None, None),
        (3, 4, 20, 0.0),
        (6, 4, 20, 2.5),
    ]


def test_deduplication_prefers_original_over_earlier_duplicate(spark):
    rows = [(1, "a_dup", at(0)), (3, "a", at(1)), (2, "a", at(1))]
    rows += [(4, None, at(0)), (5, None, at(0))]
    deduped_df = repair.dedupe_offers(
        table(spark, "offer_archive", "row_id record_id received_at", rows)
    )
    assert dict(deduped_df.select("row_id", "copies").collect()) == {2: 2, 4: 0, 5: 0}
