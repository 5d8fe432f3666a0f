import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from offermill.llm import queries
from offermill.llm.language_id import LanguageProfiles, filter_by_language_score
from tests.helpers import assert_same_rows, index_by, collect_rows, read_table_rows
from tests.llm.corpora import SYLLABLES, documents, make_edge_case_texts, generate_text


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def collect_language_predictions(docs_df, profiles) -> list[dict]:
    predictions_df = docs_df.select(
        "lang", "text", profiles.identify(F.col("text")).alias("found")
    )
    return collect_rows(predictions_df.select("lang", "text", "found.*"))


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(lang, generate_text(n, 300, lang)) for lang in SYLLABLES for n in range(5)]
    return LanguageProfiles.learn(
        create_labelled_df(spark, [*rows, (None, "zzz"), ("xx", None)])
    )


def test_predicts_language_of_held_out_documents(spark, typical_dir):
    predictions = index_by(
        "doc_id", collect_rows(queries.predict_document_languages(spark, typical_dir))
    )
    docs = read_table_rows(typical_dir, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0]
    assert len(predictions) == len(docs) and all(
        0 <= row["score"] <= 1 for row in predictions.values()
    )
    assert {doc_id for doc_id, row in predictions.items() if row["held_out"]} == {
        doc["doc_id"] for doc in held_out
    }
    n_correct = sum(
        predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out
    )
    assert n_correct >= 0.98 * len(held_out)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (
            (n, generate_text(n, 50, "ru"), "ru")
            if zlib.crc32(b"%d" % n) % 5 == 0
            else (n, generate_text(n, 50), "en")
        )
        for n in range(40)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions = collect_rows(queries.predict_document_languages(spark, str(tmp_path)))
    assert {row["lang_pred"] for row in predictions} == {"en"}


def test_identifies_short_texts_and_does_not_truncate_long_texts(spark, profiles):
    rows = [
        (lang, generate_text(f"new {n}", 8, lang).upper())
        for lang in SYLLABLES
        for n in range(30)
    ]
    rows.append(("de", f"{generate_text(0, 5_000)} {generate_text(0, 60_000, 'de')}"))
    assert all(
        r["lang_pred"] == r["lang"]
        for r in collect_language_predictions(create_labelled_df(spark, rows), profiles)
    )


def test_score_is_derived_from_out_of_place_distance(spark):
    """The top n-gram counts have no ties, so frequency alone determines the expected ranks."""
    train_text = "a" * 40 + "b" * 12
    query_text = "b" * 30 + "a" * 10

    def rank_ngrams(text, top_k):
        padded = f" {text} "
        ngram_counts = Counter(
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        )
        return {
            ngram: rank
            for rank, (ngram, _) in enumerate(ngram_counts.most_common(top_k))
        }

    train_ranks = rank_ngrams(train_text, 6)
    distance = sum(
        abs(train_ranks[g] - r) if g in train_ranks else 6
        for g, r in rank_ngrams(query_text, 5).items()
    )
    identical_profiles = LanguageProfiles.learn(
        create_labelled_df(spark, [("y", train_text), ("x", train_text)]), 6, 5
    )
    [prediction] = collect_language_predictions(
        create_labelled_df(spark, [(None, query_text)]), identical_profiles
    )
    assert (prediction["lang_pred"], prediction["score"]) == (
        "x",
        pytest.approx(1 - distance / 30),
    )


def test_language_is_undetermined_iff_text_has_no_letters(spark, profiles, texts):
    predictions = collect_language_predictions(documents(spark, texts), profiles)
    assert len(predictions) == len(texts)
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (SYLLABLES if has_letter else ["und"])
        assert 0 <= row["score"] <= has_letter


def test_filtering_keeps_prose_and_drops_unknown_scripts(spark, profiles):
    texts = [
        row for row in make_edge_case_texts() if row[0] not in (4, 5, 12, 13, -(2**62))
    ]
    docs_df = documents(spark, [*texts, (20, "αβγδ εζηθ ικλμ νξοπ ρστυ φχψω")])
    expected = [
        row for row in collect_rows(docs_df) if re.search("[a-z]", row["text"] or "")
    ]
    assert_same_rows(
        collect_rows(filter_by_language_score(docs_df, profiles)), expected
    )


def test_filtering_without_labels_keeps_all_texts_with_letters(spark):
    docs_df = documents(spark, [(1, "some words"), (2, "12"), (3, None)], lang=None)
    empty_profiles = LanguageProfiles.learn(docs_df)
    assert {
        row["lang_pred"]
        for row in collect_language_predictions(docs_df, empty_profiles)
    } == {"und"}
    assert [
        row["doc_id"]
        for row in collect_rows(filter_by_language_score(docs_df, empty_profiles))
    ] == [1]
