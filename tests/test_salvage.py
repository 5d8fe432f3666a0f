"""Reading broken JSON as far as it goes. The payloads are made up and corrupted for the test."""

import json

import pytest

from offermill.operators.salvage import repair_json_object
from offermill.plans import ingest
from tests.helpers import index_by, collect_rows, read_table_rows


@pytest.mark.parametrize(
    "text, members, whole",
    [
        ('{"a": 1, "b": {"c": [],} , }', {"a": 1, "b": {"c": []}}, True),
        (
            '{a_1: "x, b: 2,}" 2b : [{c: null}]}',
            {"a_1": "x, b: 2,}", "2b": [{"c": None}]},
            True,
        ),
        ('{"a": {} "b": -1.5e3\n"c": true}', {"a": {}, "b": -1500, "c": True}, True),
        ('{"a": "x", "b": 12', {"a": "x"}, False),
        ('{"a": "x", "b": 12.', {"a": "x"}, False),
        ('{"a": "x", "b": 12 ', {"a": "x", "b": 12}, False),
        ('{"a": true', {"a": True}, False),
        ('{"a": [1], "b": tru', {"a": [1]}, False),
        ('{"a": 1, "b": {"c": 2, "d": "cut', {"a": 1}, False),
        ('{"a": "x""b": 2}', {"a": "x"}, False),
        ('{"a": 1,, "b": 2}', {"a": 1}, False),
        ('{"a": [1,]}', {}, False),
        ('{"a": [1 2]}', {}, False),
        ('{"a": "bad \\x escape"}', {}, False),
        ("{,}", {}, False),
        ("{'a': 1}", {}, False),
        ("{ключ: 1}", {}, False),
        ("{", {}, False),
    ],
)
def test_repairs_only_supported_syntax_errors(text, members, whole):
    repaired, is_complete = repair_json_object(text)
    assert (json.loads(repaired), is_complete) == (members, whole)


def test_truncated_json_yields_prefix_of_original_members():
    members = {"a": 'x"\\é', "b": [1.25, {"c": [[], {}]}], "d": 1234, "e": None}
    text = json.dumps(members)
    for length in range(1, len(text)):
        repaired, is_complete = repair_json_object(text[:length])
        recovered = list(json.loads(repaired).items())
        assert not is_complete and recovered == list(members.items())[: len(recovered)]


def test_every_malformed_object_is_salvaged_or_quarantined(spark, data_dir, tmp_path):
    payloads = {
        row["message_id"]: row["msg_value"]
        for row in read_table_rows(data_dir, "topic_messages")
    }
    rejected_df = ingest.route_messages(spark, data_dir).filter(
        "reason = 'not_json_object'"
    )
    malformed_ids = {
        row.message_id
        for row in rejected_df.collect()
        if payloads[row.message_id][:1] == b"{"
    }
    results = index_by(
        "message_id",
        collect_rows(ingest.salvage_broken_json(spark, data_dir, f"{tmp_path}/o")),
    )
    assert results.keys() == malformed_ids
    for message_id, row in results.items():
        repaired, is_complete = repair_json_object(payloads[message_id].decode())
        assert (row["whole"], row["record_id"]) == (
            is_complete,
            json.loads(repaired).get("record_id"),
        )
    reader = spark.read.schema("message_id long, msg_value binary")
    quarantined = dict(reader.parquet(f"{tmp_path}/o/output=quarantine").collect())
    assert quarantined == {
        key: payloads[key] for key, row in results.items() if not row["whole"]
    }
