"""Compare messages and export files with a plain-Python encoding of the outbox."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from offermill.operators.encoding import sanitize_utf8_records, flatten_outbox
from offermill.plans import outbox
from offermill.producer import SendReport, publish
from offermill.sinks.exports import CSV_HEADER
from offermill.sources.tables import read_table
from offermill.sources.topics import FolderTopic
from tests.helpers import (
    NAN,
    index_by,
    data_files,
    read_file_lines,
    collect_rows,
    read_table_rows,
)

CSV_FIELDS = CSV_HEADER.split(",")


def get_payloads_by_counter(data_dir: str) -> dict:
    """Map each counter to its payload: a record dict, text, bytes, or None if it cannot be sent."""

    def build_payload(row):
        raw = row["raw_bytes"] or b""
        if row["payload_kind"] != "record":
            return {"text": raw.decode(errors="ignore"), "bytes": raw}.get(
                row["payload_kind"]
            )
        offer = row["offer"] or dict.fromkeys(CSV_FIELDS)
        if offer["product_name"] is not None:
            offer["product_name"] = offer["product_name"].decode(errors="ignore")
        if offer["seller_rating"] == NAN:
            offer["seller_rating"] = None
        return {
            name: offer[name]
            for name in CSV_FIELDS
            if name not in (row["absent_fields"] or [])
        }

    rows = sorted(read_table_rows(data_dir, "outbox"), key=lambda row: row["counter"])
    return {row["counter"]: build_payload(row) for row in rows}


def get_text_payloads(data_dir: str) -> dict:
    items = get_payloads_by_counter(data_dir).items()
    return {
        counter: payload
        for counter, payload in items
        if isinstance(payload, dict | str)
    }


def assert_encoded_payload(value: bytes | None, payload) -> None:
    if isinstance(payload, dict):
        assert json.loads(value) == payload
        assert b"\\u04" not in value
    else:
        assert value == (payload.encode() if isinstance(payload, str) else payload)


def test_encoded_payloads(spark, data_dir):
    encoded = index_by("counter", collect_rows(outbox.encode_payload(spark, data_dir)))
    for counter, payload in get_payloads_by_counter(data_dir).items():
        assert_encoded_payload(encoded.pop(counter)["msg_value"], payload)
    assert not encoded


def test_topic_contains_every_sendable_record_with_its_key(spark, data_dir):
    messages = index_by(
        "counter", collect_rows(outbox.sink_keyed_topic(spark, data_dir))
    )
    sendable = {
        key: value
        for key, value in get_payloads_by_counter(data_dir).items()
        if value is not None
    }
    assert messages.keys() == sendable.keys()
    for counter, payload in sendable.items():
        message = messages[counter]
        assert_encoded_payload(message["msg_value"], payload)
        columns = ("msg_key", "field_count", "product_name", "raw_value")
        actual = [message[name] for name in columns]
        if isinstance(payload, dict):
            key = payload.get("marketplace") or payload.get("product_id") or None
            assert actual == [key, len(payload), payload.get("product_name"), None]
        else:
            assert actual == [None, None, None, message["msg_value"]]


def test_publish_counts_errors_separately_and_partitions_by_key(
    spark, awkward_dir, tmp_path
):
    records = sanitize_utf8_records(
        flatten_outbox(read_table(spark, awkward_dir, "outbox"))
    )
    topic = FolderTopic(spark, str(tmp_path), partitions=5)
    unsendable = Counter(
        payload is None for payload in get_payloads_by_counter(awkward_dir).values()
    )
    assert publish(records, topic, "first") == SendReport(
        unsendable[False], unsendable[True]
    )
    assert publish(records, topic, "first") == SendReport(0, 0)
    assert topic.read().count() == unsendable[False]

    partitions_by_key = defaultdict(set)
    for message in collect_rows(spark.read.parquet(f"{tmp_path}/first")):
        partitions_by_key[message["msg_key"]].add(message["partition"])
    assert partitions_by_key.pop(None) == set(range(5))
    assert all(len(partitions) == 1 for partitions in partitions_by_key.values())


def test_wrapped_payloads_round_trip(spark, data_dir):
    wrapped = index_by(
        "counter", collect_rows(outbox.wrap_raw_payload(spark, data_dir))
    )
    for counter, payload in get_text_payloads(data_dir).items():
        row = wrapped.pop(counter)
        expected = payload if isinstance(payload, dict) else {"raw": payload}
        assert json.loads(row["wrapped"]) == expected
        assert not re.search("[\r\n]", row["wrapped"])
        assert (row["field_count"], row["raw_text"]) == (
            len(expected),
            expected.get("raw"),
        )
    assert not wrapped


def parse_json_object(line: str) -> dict | None:
    try:
        parsed = json.loads(line)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def test_jsonl_export_matches_payloads(spark, data_dir, tmp_path):
    rows = collect_rows(outbox.export_jsonl(spark, data_dir, f"{tmp_path}/out"))
    lines = [line for path in data_files(tmp_path) for line in read_file_lines(path)]
    assert Counter(row["line"] for row in rows) == Counter(lines)

    def normalize_line(line):
        return (
            line
            if parse_json_object(line) is None
            else json.dumps(parse_json_object(line), sort_keys=True)
        )

    expected = [
        (
            json.dumps(payload)
            if isinstance(payload, dict)
            else re.sub("[\r\n]", " ", payload)
        )
        for payload in get_text_payloads(data_dir).values()
    ]
    assert Counter(map(normalize_line, lines)) == Counter(map(normalize_line, expected))
    for row in rows:
        line, *actual = row.values()
        if (parsed := parse_json_object(line)) is None:
            assert actual == [None, None, None, None, line]
        else:
            field_values = [
                parsed.get(name) for name in ("record_id", "product_name", "price_rub")
            ]
            assert actual == [len(parsed), *field_values, None]


def test_every_csv_file_has_one_header_and_thirteen_fields_per_line(
    spark, data_dir, tmp_path
):
    count = outbox.export_csv(spark, data_dir, f"{tmp_path}/out").count()
    files = [read_file_lines(path) for path in data_files(tmp_path)]
    assert CSV_FIELDS == read_table(spark, data_dir, "outbox").select("offer.*").columns
    assert sum(len(lines) - 1 for lines in files) == count
    for header, *lines in files:
        assert header == CSV_HEADER
        assert all(line.count(",") == 12 and line != header for line in lines)


def test_json_export_paginates_by_row_position(spark, data_dir):
    pages = index_by("page_no", collect_rows(outbox.export_json_pages(spark, data_dir)))
    items = list(get_text_payloads(data_dir).items())
    for page_no, start in enumerate(range(0, len(items), 1000), 1):
        counters, records = zip(*items[start : start + 1000])
        page = pages.pop(page_no)
        document = json.loads(page["document"])
        datetime.fromisoformat(document.pop("generated_at"))
        assert document == {"count": len(records), "records": list(records)}
        assert page["record_count"] == len(records)
        assert (page["first_counter"], page["last_counter"]) == (
            counters[0],
            counters[-1],
        )
    assert not pages


def test_export_does_not_overwrite_existing_directory(spark, small_dir, tmp_path):
    (tmp_path / "mine.txt").write_text("keep")
    with pytest.raises(AnalysisException):
        outbox.export_parquet(spark, small_dir, str(tmp_path))
    assert (tmp_path / "mine.txt").read_text() == "keep"
