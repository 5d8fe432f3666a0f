"""Compare SlicedOrdering's running aggregates with a brute-force loop over the sorted rows."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from offermill.operators.ordering import (
    SlicedOrdering,
    count_before,
    first_before,
    last_before,
    max_before,
)
from tests.helpers import index_by, create_df, collect_rows

SCHEMA = "id bigint, owner string, time timestamp, value int"


@pytest.fixture(scope="module")
def events():
    """Return skewed rows: about half share one owner, and about half share one timestamp."""
    rng = random.Random(3)
    timestamps = [
        None,
        *(datetime(2025, 1, 1) + timedelta(microseconds=n) for n in range(-20, 20)),
    ]
    owners = [None, "", *map(str, range(30))]
    return [
        {
            "id": event_id,
            "owner": rng.choice(["hot", rng.choice(owners)]),
            "time": rng.choice([timestamps[5], rng.choice(timestamps)]),
            "value": rng.randrange(-99, 99) if rng.random() < 0.02 else None,
        }
        for event_id in rng.sample(range(-(10**15), 10**15), 2000)
    ]


def compute_expected_brute_force(events, partition_by):
    values_by_key, expected = defaultdict(list), {}
    for row in sorted(events, key=lambda row: (row["time"] or datetime.min, row["id"])):
        values = values_by_key[tuple(row[name] for name in partition_by)]
        expected[row["id"]] = {
            **row,
            "count": len(values),
            "last": values[-1] if values else None,
            "max": max(values, default=None),
            "first": values[0] if values else None,
        }
        if row["value"] is not None:
            values.append(row["value"])
    return expected


def running(ordering, df):
    value = F.col("value")
    aggregates = {
        "count": count_before(value.isNotNull()),
        "last": last_before(value),
        "max": max_before(value),
        "first": first_before(value),
    }
    return index_by("id", collect_rows(ordering.running(df, **aggregates)))


@pytest.mark.parametrize("within", [[], ["owner"]])
@pytest.mark.parametrize("slices", [1, 2, 9, 500])
def test_running_aggregates_are_independent_of_slice_count(
    spark, events, within, slices
):
    df = create_df(spark, events, SCHEMA)
    ordering = SlicedOrdering(df, ["time", "id"], within, slices)
    assert running(ordering, df) == compute_expected_brute_force(events, within)


@pytest.mark.parametrize("within", [[], ["owner"]])
def test_running_aggregates_carry_across_empty_slices(spark, events, within):
    ordering = SlicedOrdering(
        create_df(spark, events, SCHEMA), ["time", "id"], within, slices=300
    )
    non_null_rows = [row for row in events if row["value"] is not None]
    assert running(
        ordering, create_df(spark, non_null_rows, SCHEMA)
    ) == compute_expected_brute_force(non_null_rows, within)


def test_skewed_key_and_timestamp_are_split_across_slices(spark, events):
    df = create_df(spark, events, SCHEMA)
    sliced_df = SlicedOrdering(df, ["time", "id"], ["owner"], slices=20).sliced(
        df, "slice"
    )
    slice_sizes = Counter(row["slice"] for row in collect_rows(sliced_df))
    assert len(slice_sizes) == 20
    assert max(slice_sizes.values()) < 2 * len(events) / 20


@pytest.mark.parametrize("slices", [1, 16])
@pytest.mark.parametrize("first", [None, 0, 1, 777, 5000])
def test_row_numbers_follow_sort_order_and_limit(spark, events, slices, first):
    df = create_df(spark, events, SCHEMA)
    numbered_df = SlicedOrdering(df, ["id"], slices=slices).numbered(df, "place", first)
    expected = dict(enumerate(sorted(row["id"] for row in events)[:first], 1))
    assert {row["place"]: row["id"] for row in collect_rows(numbered_df)} == expected
