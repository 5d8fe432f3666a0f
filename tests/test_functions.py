"""Compare column functions with plain-Python equivalents. The corrupted text is synthetic."""

import itertools
import json
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from offermill.functions import json_text, labels, text, times
from offermill.functions.draws import SeededRandom
from offermill.functions.sql_text import sql_tuple
from tests.awkward_tables import EXTREME_TIMESTAMPS, EDGE_CASE_TEXTS
from tests.helpers import assert_uniform, create_df, normalize_value, collect_rows


def apply_column_function(spark, function, values, data_type):
    df = create_df(spark, list(enumerate(values)), f"place int, value {data_type}")
    rows = collect_rows(df.select("place", function(F.col("value")).alias("result")))
    return [row["result"] for row in sorted(rows, key=lambda row: row["place"])]


def test_remove_invalid_utf8_matches_decode_ignoring_errors(spark):
    boundary_bytes = bytes.fromhex("00417f808f909fa0bdbfc0c2dfe0e1edeff0f1f4f5ff")
    rng = random.Random(1)
    values = [bytes(triple) for triple in itertools.product(boundary_bytes, repeat=3)]
    values += [bytes(rng.choices(boundary_bytes, k=8)) for _ in range(10_000)]
    values.append("я�😀".encode() * 50_000 + b"\xed\xa0\x80")
    expected = [value.decode(errors="ignore") for value in values]
    assert apply_column_function(
        spark, text.remove_invalid_utf8, [*values, None], "binary"
    ) == [*expected, None]


def test_remove_disallowed_chars_keeps_exactly_the_allowed_chars(spark):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10100)]))
    allowed = [
        *range(0x09, 0x0E),
        *range(0x20, 0x7F),
        0x401,
        *range(0x410, 0x450),
        0x451,
    ]
    cleaned = apply_column_function(
        spark, text.remove_disallowed_chars, [all_chars, "№", None], "string"
    )
    assert cleaned == ["".join(map(chr, allowed)), "", None]


def test_unquote_removes_one_pair_only(spark):
    cases = {
        '"a"': "a",
        'a""': "a",
        '""a""': '"a"',
        '"': '"',
        '""': "",
        'a"': 'a"',
        None: None,
    }
    assert apply_column_function(spark, text.unquote, list(cases), "string") == list(
        cases.values()
    )


def test_time_functions_use_utc_before_epoch_and_in_dst_gap(spark):
    timestamps = [
        *map(normalize_value, EXTREME_TIMESTAMPS),
        datetime(2025, 3, 9, 2, 30, 0, 120_000),
    ]

    def truncate_to_minute(column):
        return times.period_start(column, times.MINUTE)

    def evaluate(function):
        return apply_column_function(spark, function, timestamps, "timestamp")

    assert evaluate(times.format_iso_timestamp) == [ts.isoformat() for ts in timestamps]
    assert evaluate(times.utc_date) == [ts.date() for ts in timestamps]
    assert evaluate(times.utc_hour) == [ts.hour for ts in timestamps]
    assert evaluate(truncate_to_minute) == [
        ts.replace(second=0, microsecond=0) for ts in timestamps
    ]
    assert (
        evaluate(
            lambda column: times.parse_iso_timestamp(times.format_iso_timestamp(column))
        )
        == timestamps
    )


def test_parse_iso_timestamp_accepts_utc_offsets_and_rejects_invalid_input(spark):
    cases = {
        "2025-03-10T12:00:00.5+03:00": datetime(2025, 3, 10, 9, 0, 0, 500_000),
        "2025-03-10T12:00:00-0130": datetime(2025, 3, 10, 13, 30),
        "2025-03-10T12:00:00Z": datetime(2025, 3, 10, 12),
        **dict.fromkeys(
            ["2025-03-10T12:00:00\n", "2025-03-10T12:00:00 UTC", "2025", "now", ""]
        ),
        "2025-02-30T12:00:00": None,
    }
    assert apply_column_function(
        spark, times.parse_iso_timestamp, list(cases), "string"
    ) == list(cases.values())


def test_json_strings_round_trip(spark):
    assert [
        json.loads(s)
        for s in apply_column_function(
            spark, json_text.to_json_string, EDGE_CASE_TEXTS, "string"
        )
    ] == EDGE_CASE_TEXTS


def test_json_object_distinguishes_absent_from_null(spark):
    def encode(absent_fields):
        return json_text.to_json_object(
            {"a": F.lit("Ё\n"), "b": F.lit(None).cast("int")}, absent_fields
        )

    encoded = apply_column_function(
        spark, encode, [[], None, ["a"], ["b"], ["a", "b"]], "array<string>"
    )
    full_json = '{"a":"Ё\\n","b":null}'
    assert encoded == [full_json, full_json, '{"b":null}', '{"a":"Ё\\n"}', "{}"]


def test_sql_literals_for_each_type(spark):
    rows = [
        ("a\\'b", -5, 1.5, datetime(2025, 1, 2, 3, 4, 5, 9)),
        (None, None, float("nan"), None),
    ]
    df = create_df(spark, rows, "text string, whole int, real double, time timestamp")
    rendered = [row[0] for row in df.select(sql_tuple(df.schema.fields)).collect()]
    assert rendered == [
        r"('a\\\'b', -5, 1.5, '2025-01-02 03:04:05')",
        "(NULL, NULL, NULL, NULL)",
    ]


def test_record_ids_are_padded_but_never_truncated(spark):
    ids = apply_column_function(
        spark, labels.format_record_id, [7, 123_456_789], "bigint"
    )
    assert ids == ["rec_00000007", "rec_123456789"]
    assert apply_column_function(
        spark, labels.parse_record_counter, [*ids, "rec_7_dup"], "string"
    ) == [7, 123_456_789, None]


def test_random_integers_are_uniform_and_independent(spark):
    rng = SeededRandom("id")
    reseeded_rng = SeededRandom("id", seed=43)
    random_columns = [
        rng.integer("a", 1, 4),
        rng.integer("b", -2, 1),
        reseeded_rng.integer("a", 1, 4),
    ]
    samples = [
        tuple(row) for row in spark.range(30_000).select(*random_columns).collect()
    ]
    assert_uniform(samples, itertools.product(range(1, 5), range(-2, 2), range(1, 5)))


def test_random_bytes_are_uniform_and_length_limited(spark):
    rows = spark.range(2000).select(SeededRandom("id").binary("noise", 50)).collect()
    assert_uniform(b"".join(row[0] for row in rows), range(256))
    with pytest.raises(ValueError):
        SeededRandom().binary("noise", 65)
