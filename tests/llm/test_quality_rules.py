import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from offermill.llm import queries
from offermill.llm.documents import read_documents
from offermill.llm.quality_rules import (
    LabelModel,
    QualityRule,
    assess_quality,
    compute_text_signals,
)
from tests.helpers import assert_same_rows, index_by, collect_rows, read_table_rows
from tests.llm.corpora import documents, generate_text, read_stored_texts, split_words


def expected_base_counts(doc_id, text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    }


def test_base_counts_match_python_reference(spark, texts):
    edge_cases = ["a " * 8, "a " * 9, "x\n \nx\n \nx\r\n"]
    edge_cases.append(
        f"{generate_text(0, 15)} {generate_text(1, 70)} {generate_text(0, 15)}"
    )
    texts = texts and [*texts, *enumerate(edge_cases, 5_000)]
    rows = collect_rows(assess_quality(documents(spark, texts)))
    assert not any(row["kept"] and row["base_failed"] for row in rows)
    actual = [{name: row[name] for name in expected_base_counts(0, "")} for row in rows]
    assert_same_rows(actual, [expected_base_counts(*row) for row in texts])


def test_predictions_match_unseen_labels(spark, typical_dir):
    rows_by_id = index_by(
        "doc_id", collect_rows(queries.classify_document_quality(spark, typical_dir))
    )
    labelled = [
        (rows_by_id[row["doc_id"]], row["quality"])
        for row in read_table_rows(typical_dir, "labels")
    ]
    labelled = [
        (row["kept"], label) for row, label in labelled if not row["base_failed"]
    ]
    assert np.mean([is_kept for is_kept, label in labelled if label]) > 0.99
    assert np.mean([is_kept for is_kept, label in labelled if not label]) < 0.1


def test_single_failed_rule_does_not_reject_document(spark, small_dir):
    repetitive_text = "\n".join(f"{generate_text(n, 30)}\nand so on" for n in range(10))
    quality_df = assess_quality(
        documents(spark, [*read_stored_texts(small_dir), (-1, repetitive_text)])
    )
    [row] = collect_rows(quality_df.filter("doc_id = -1"))
    assert row["n_dup_lines"] > 0.4 * row["n_lines"] and row["kept"]


def test_clean_corpus_has_no_rejected_documents(spark):
    docs = documents(spark, [(n, generate_text(n, 20 + n % 100)) for n in range(1_000)])
    assert assess_quality(docs).filter("not kept").count() == 0


def test_label_model_recovers_simulated_rule_accuracies(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    is_bad = rng.random((20_000, 1)) < 0.3
    votes_bad = is_bad == (rng.random((20_000, 5)) < accuracies)
    signals = np.where(rng.random(votes_bad.shape) < 0.2, 0.5, votes_bad)
    rules = [QualityRule(name, lambda name=name: F.col(name), 0, 1) for name in "abcde"]
    model = LabelModel.fit(
        spark.createDataFrame(signals.tolist(), list("abcde")), rules
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)


def test_text_signals_plan_has_no_python_udf_or_shuffle(spark, small_dir):
    plan = (
        compute_text_signals(read_documents(spark, small_dir))
        ._jdf.queryExecution()
        .simpleString()
    )
    assert not re.search("Python|Arrow|Exchange", plan)
