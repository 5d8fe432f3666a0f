"""Hand-written parsing and cleaning test cases. The malformed payloads are synthetic."""

import json
import random
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from offermill.operators import cleaning
from offermill.operators.parsing import parse_offers, route_offers
from offermill.operators.topic_profile import profile_fields
from offermill.plans import ingest, quality
from offermill.schemas import ANOMALIES, OFFER_FIELDS
from offermill.sources.files import load_jsonl, summarize_load
from tests.helpers import NAN, index_by, create_df, collect_rows, read_table_rows

# Each case is (payload, expected rejection reason, expected parsed fields).
PAYLOAD_CASES = [
    (None, "no_value", {}),
    (b"", "no_value", {}),
    (b'{"data_quality": "normal", "category": "\xff"}', "not_utf8", {}),
    (b" \n", "not_json_object", {}),
    (b'[{"data_quality": "normal"}]', "not_json_object", {}),
    (b'{"data_quality": "normal",}', "not_json_object", {}),
    (b"{'data_quality': 'normal'}", "not_json_object", {}),
    (
        b'{"data_quality": "normal", "category": "x\n, "stock": 2}',
        "not_json_object",
        {},
    ),
    (b'{"a":1},"b":2', "not_json_object", {}),
    (b'{"a":1},"b":{"c":1}', "not_json_object", {}),
    (b'{"_whole":true} junk}', "not_json_object", {}),
    (b'{"data_quality": "normal"} junk', "not_json_object", {}),
    (b'{"data_quality": "normal"}{"data_quality": "normal"}', "not_json_object", {}),
    (b'{"data_quality": "normal", "inner": {"a": 1}', "not_json_object", {}),
    (b'{"data_quality": "normal", "category": "open}', "not_json_object", {}),
    (b' {"data_quality": "normal"}\r\n', None, {"data_quality": "normal"}),
    (b"{}", "no_label", {}),
    (b"{ } ", "no_label", {}),
    (
        b'{"record_id": 5, "DATA_QUALITY": "normal", "_error": 1}',
        "no_label",
        {"record_id": "5"},
    ),
    (
        b'{"data_quality": "", "stock": "1", "price_rub": 1.0}',
        None,
        {"data_quality": ""},
    ),
    (
        b'{"price_rub": 2147483648, "stock": -2147483648, "data_quality": "n\\u006frmal"}',
        None,
        {"stock": -(2**31), "data_quality": "normal"},
    ),
    (
        b'{"stock": {"data_quality": "normal"}, "seller_rating": 4, "timestamp": 1741500000}',
        "no_label",
        {"seller_rating": 4.0},
    ),
]


@pytest.mark.parametrize("fields", [list(OFFER_FIELDS), ["data_quality"]])
def test_rejection_reason_is_independent_of_selected_fields(spark, fields):
    values = [(index, case[0]) for index, case in enumerate(PAYLOAD_CASES)]
    messages = create_df(spark, values, "place int, msg_value binary")
    routed = index_by(
        "place", collect_rows(route_offers(parse_offers(messages, fields)))
    )
    for index, (payload, reason, offer) in enumerate(PAYLOAD_CASES):
        assert routed[index]["reason"] == reason, payload
        assert [routed[index][name] for name in fields] == [
            offer.get(name) for name in fields
        ]


def test_field_profile_uses_last_value_of_duplicate_key(spark):
    payloads = [
        b'{"a": 1, "a": {"b": 1, "b": 2}}',
        b'{"a": "1"}',
        b'{"a": 1}}',
        b'{"a": 1} junk',
    ]
    messages = create_df(spark, [[payload] for payload in payloads], "msg_value binary")
    profile = collect_rows(profile_fields(messages).filter("NOT declared"))
    assert {tuple(row.values()) for row in profile} == {
        ("a", "object", False, 1, 0.5),
        ("a", "string", False, 1, 0.5),
    }


def test_rejected_messages_are_quarantined_with_raw_bytes(spark, awkward_dir, tmp_path):
    routes = collect_rows(
        ingest.route_messages(spark, awkward_dir, f"{tmp_path}/routes")
    )
    messages = index_by("message_id", read_table_rows(awkward_dir, "topic_messages"))
    quarantined = collect_rows(spark.read.parquet(f"{tmp_path}/routes/output=rejected"))
    assert {
        row["message_id"]: (row["msg_value"], row["reason"]) for row in quarantined
    } == {
        row["message_id"]: (messages[row["message_id"]]["msg_value"], row["reason"])
        for row in routes
        if row["route"] == "rejected"
    }


def test_validation_writes_each_offer_unchanged_to_valid_or_quarantine(
    spark, awkward_dir, tmp_path
):
    quality.validate_offers(spark, awkward_dir, f"{tmp_path}/checked")
    stored = index_by("row_id", collect_rows(spark.read.parquet(f"{tmp_path}/checked")))
    for offer in read_table_rows(awkward_dir, "offer_archive"):
        row = stored.pop(offer["row_id"])
        assert offer.items() <= row.items()
        assert row["output"] == ("valid" if row["valid"] else "quarantine")
    assert not stored


def test_load_jsonl_quarantines_malformed_lines_unchanged(spark, tmp_path):
    valid_lines = [
        b'{"price_rub": 5, "timestamp": "2025-03-10T00:00:00"}\r',
        b'{"price_rub": "5"}',
        b"{}",
    ]
    malformed_lines = [b'{"price_rub": 5,} ', b"[1]", b"\xff\x00", b""]
    (tmp_path / "offers.jsonl").write_bytes(
        b"\n".join([*valid_lines, *malformed_lines]) + b"\n"
    )
    tables = load_jsonl(spark, f"{tmp_path}/offers.jsonl", f"{tmp_path}/tables")
    quarantined = tables["set_aside"].selectExpr("binary(line)").collect()
    assert sorted(row[0] for row in quarantined) == sorted(malformed_lines)
    assert {tuple(row.values()) for row in collect_rows(summarize_load(tables))} == {
        ("loaded", datetime(2025, 3, 10).date(), None, 1, 5),
        ("loaded", None, None, 2, 0),
        ("set_aside", None, None, 4, 0),
    }


def test_cleaning_supports_arbitrary_schemas_and_is_idempotent(spark):
    schema = (
        "`a.b` string, small tinyint, exact decimal(5, 2), real float, time timestamp"
    )
    rows = [("é!", None, None, float("nan"), datetime(1969, 1, 1, 0, 0, 0, 5))]
    cleaned_df = cleaning.clean_for_store(create_df(spark, rows, schema))
    assert list(collect_rows(cleaned_df)[0].values()) == [
        "!",
        0,
        Decimal(0),
        NAN,
        datetime(1969, 1, 1),
    ]
    assert cleaned_df.dtypes == create_df(spark, rows, schema).dtypes
    assert collect_rows(cleaning.clean_for_store(cleaned_df)) == collect_rows(
        cleaned_df
    )


def test_conform_to_schema_matches_by_name_and_fills_missing_columns(spark):
    df = create_df(spark, [("c", 7)], "category string, product_name int")
    conformed_df = cleaning.conform_to_schema(df, ANOMALIES)
    assert dict(conformed_df.dtypes) == ANOMALIES.columns
    assert tuple(conformed_df.first()) == (None, None, "7", 0.0, "c")
    with pytest.raises(ValueError, match="prize"):
        cleaning.conform_to_schema(create_df(spark, [(1,)], "prize int"), ANOMALIES)


def test_sanitize_utf8_recurses_into_structs(spark):
    rows = [({"inner": {"name": b"a\xffb", "size": 1}},), ({"inner": None},)]
    df = create_df(spark, rows, "outer struct<inner: struct<name: binary, size: int>>")
    sanitized = [
        row["outer"]["inner"]
        for row in collect_rows(cleaning.sanitize_utf8_columns(df, ["outer"]))
    ]
    assert sanitized == [{"name": "ab", "size": 1}, None]


def test_fuzzed_payload_validity_matches_python_json_parser(spark):
    rng = random.Random(2)
    original = (
        r'{"stock": 12, "category": "a\"Ж", "t": [1.5e3, null, {"k": true}], "e": {}}'
    )

    def mutate_payload() -> str:
        characters = list(original)
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(characters) + 1)
            replacement = rng.choices('{}[]",:\\ \n0.-e', k=rng.randint(0, 2))
            characters[index : index + rng.choice([0, 1, 1, 99])] = replacement
        return "".join(characters)

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    texts = sorted({mutate_payload() for _ in range(30_000)})
    parsed = parse_offers(
        create_df(spark, [[text] for text in texts], "msg_value string")
    )
    valid_texts = {
        row["msg_value"] for row in collect_rows(parsed.filter("defect IS NULL"))
    }
    assert valid_texts == set(filter(is_json_object, texts))
    profile = profile_fields(
        create_df(spark, [[text] for text in texts], "msg_value string")
    )
    field_counts = (
        profile.filter("json_type != 'absent'").groupBy("field_name").sum("messages")
    )
    assert dict(field_counts.collect()) == Counter(
        key for text in valid_texts for key in json.loads(text)
    )


def test_undeclared_keys_do_not_invalidate_offer(spark):
    texts = [
        f'{{"{key}":{value},"data_quality":"normal","price_rub":5}}'
        for key in ("_whole", "_error", "_corrupt_record", "defect", "payload")
        for value in ('"x"', "false", "null", '{"a":[]}')
    ]
    parsed = parse_offers(
        create_df(spark, [[text] for text in texts], "msg_value string")
    )
    assert {(row["defect"], row["price_rub"]) for row in collect_rows(parsed)} == {
        (None, 5)
    }


def test_field_profile_excludes_payloads_with_trailing_content(spark):
    texts = ['{"a":1},"b":2', '{"a":1},"b":{"c":1}', '{"a":1},"payload":{"a":1}']
    texts += [" { } ", '{"a":1} ']
    profile = profile_fields(
        create_df(spark, [[text] for text in texts], "msg_value string")
    )
    assert [tuple(row) for row in profile.filter("NOT declared").collect()] == [
        ("a", "number", False, 1, 0.5)
    ]
