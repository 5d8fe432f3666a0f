"""Tests for secret scanning and redaction. All credentials used here are fake."""

import asyncio
import hashlib
import random
import re
import string
import unittest
from xml.dom import minidom

import pytest
from pyspark.sql import functions as F

from offermill.llm import queries
from offermill.llm.documents import read_documents
from offermill.llm.secret_scan import (
    RandomnessModel,
    build_training_samples,
    redact_secrets,
    scan_secrets,
)
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    generate_text,
    read_stored_texts,
)

SECRET_PATTERNS = {
    "assign": (
        r"""(?ia:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}
RANDOM_TOKEN = "q7Zk2VxJ9mWp4Lr8XcY3bFg6"
EDGE_CASE_TEXTS = [
    "😀é PassWord' : 'abc.def-1' api_key=12345 apikey=123456",
    "token=token: abcdefgh and secret\t= abcdefgh and \N{LATIN SMALL LETTER LONG S}ecret=abcdefgh",
    f"AKIA{'X' * 15} AKIA{'X7' * 8} token=AKIA{'0' * 24} {'a1' * 11}f {'a1' * 12}",
    "😀 token=abcdef " * 3_000,
]


def find_expected_secrets(text: str | None, group: int = 1) -> list[dict]:
    secrets = [
        {"kind": kind, "start": match.start(group), "end": match.end(group)}
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret["start"])


@pytest.fixture(scope="module")
def model(spark, typical_dir):
    return RandomnessModel.train(
        build_training_samples(read_documents(spark, typical_dir))
    )


def test_pattern_detection_matches_python_regex(spark, model, texts):
    texts = texts and [*texts, *enumerate(EDGE_CASE_TEXTS, 5_000)]
    actual = collect_rows(scan_secrets(documents(spark, texts), model))
    for row in actual:
        row["secrets"] = [
            secret for secret in row["secrets"] if secret["kind"] != "random"
        ]
    assert_same_rows(
        actual,
        [{"doc_id": n, "secrets": find_expected_secrets(text)} for n, text in texts],
    )


def test_query_has_no_false_positives_on_prose_and_no_python_udf(spark, typical_dir):
    expected = []
    for doc_id, text in read_stored_texts(typical_dir):
        secrets = find_expected_secrets(text, group=0)
        spans = ",".join("{kind}:{start}:{end}".format(**secret) for secret in secrets)
        counts = {
            f"n_{kind}": sum(s["kind"] == kind for s in secrets)
            for kind in SECRET_PATTERNS
        }
        digest = hashlib.sha256(spans.encode()).hexdigest()
        expected.append(
            {"doc_id": doc_id, **counts, "base_sha256": digest, "spans": spans}
        )
    spans_df = queries.find_secret_spans(spark, typical_dir)
    assert_same_rows(collect_rows(spans_df), expected)
    assert not re.search(
        "Python|Arrow|Exchange", spans_df._jdf.queryExecution().simpleString()
    )


def test_query_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [
        (1, f"😀 Token = '{'a1' * 12}' token=short"),
        (2, f"api_key:AKIA{'X7' * 8}"),
        (3, None),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = {1: "assign:2:35,hex:11:35", 2: "assign:0:28,access:8:28", 3: ""}
    actual = collect_rows(queries.find_secret_spans(spark, str(tmp_path)))
    assert {row["doc_id"]: row["spans"] for row in actual} == expected
    for row in actual:
        assert row["base_sha256"] == hashlib.sha256(row["spans"].encode()).hexdigest()


def test_model_distinguishes_held_out_keys_from_identifiers(spark, model):
    rng = random.Random(0)
    base62 = string.ascii_letters + string.digits
    alphabets = [
        base62 + "+/",
        base62,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 44)))
        for alphabet in alphabets * 125
    ]
    phrases = [generate_text(n, 5) for n in range(500)]
    identifiers = [p.title().replace(" ", "") for p in phrases] + [
        p.replace(" ", "_") for p in phrases
    ]
    samples = [(key, True) for key in keys] + [(name, False) for name in identifiers]
    positive_rate = F.avg(model.is_random(F.col("token")).cast("int"))
    tokens = spark.createDataFrame(samples, "token string, is_key boolean")
    rates = dict(tokens.groupBy("is_key").agg(positive_rate).collect())
    assert rates[True] > 0.97 and rates[False] < 0.005


def test_stdlib_identifiers_are_not_flagged_as_secrets(spark, model):
    identifiers = dir(unittest.TestCase) + dir(minidom.Document) + dir(asyncio)
    secrets_df = scan_secrets(documents(spark, [(1, " ".join(identifiers))]), model)
    assert collect_rows(secrets_df) == [{"doc_id": 1, "secrets": []}]


def test_redaction_replaces_only_secrets(spark, model):
    hex_secret = "0123456789abcdef" * 2
    text = f'\N{BYTE ORDER MARK}😀 token = "{hex_secret}" é {RANDOM_TOKEN}\N{BYTE ORDER MARK}.'
    docs = documents(spark, [*make_edge_case_texts(), (100, text), (101, RANDOM_TOKEN)])
    expected = collect_rows(docs)
    for row in expected:
        if row["doc_id"] in (100, 101):
            row["text"] = re.sub(
                f"{hex_secret}|{RANDOM_TOKEN}", "[SECRET]", row["text"]
            )
            row["n_chars"] = len(row["text"])
    redacted_df = redact_secrets(docs, model)
    assert redacted_df.dtypes == docs.dtypes
    assert_same_rows(collect_rows(redacted_df), expected)


def test_model_trained_without_both_classes_flags_no_token_as_random(spark):
    untrained_model = RandomnessModel.train(
        build_training_samples(documents(spark, [])).filter("is_random")
    )
    secrets_df = scan_secrets(documents(spark, [(1, RANDOM_TOKEN)]), untrained_model)
    assert collect_rows(secrets_df) == [{"doc_id": 1, "secrets": []}]
