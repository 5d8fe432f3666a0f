from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from offermill.llm import passage_dedup, tasks
from offermill.llm.tokenizing import tokenizer_path
from tests.helpers import index_by, collect_rows
from tests.llm.corpora import (
    documents,
    perturb_text,
    make_edge_case_texts,
    generate_text,
)


def run(spark, texts, data_dir) -> dict[str, list[dict]]:
    docs_df = documents(spark, texts)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    stage_dfs = {
        name: spark.read.parquet(f"{data_dir}/out/{name}") for name in stage_names
    }
    assert all(df.dtypes == docs_df.dtypes for df in list(stage_dfs.values())[:-1])
    return {name: collect_rows(df) for name, df in stage_dfs.items()}


def test_packed_token_ids_reflect_every_stage(spark, tmp_path):
    original = generate_text("original", 400)
    passage = generate_text("passage", 80)
    unique_text = generate_text("own", 200)
    injected_texts = {
        100: f"{original} {passage}",
        101: f"{perturb_text(original, 200)} {passage}",
        102: f"{passage} {unique_text}",
        # This is a fake password.
        103: f"{generate_text('leaky', 50)} password: hunter-22 end",
        104: "0 1 2 3 4 5 6",
    }
    outputs = run(spark, [*make_edge_case_texts(), *injected_texts.items()], tmp_path)
    tokenizer = Tokenizer.from_file(str(tokenizer_path("byte_bpe_50k.json")))
    pieces = index_by(
        "doc_id",
        [piece for piece in outputs["packing"] if piece["doc_id"] in injected_texts],
    )
    decoded = {
        doc_id: tokenizer.decode(np.frombuffer(piece["ids"], "<u4")[:-1])
        for doc_id, piece in pieces.items()
    }
    redacted = injected_texts[103].replace("hunter-22", "[SECRET]")
    assert decoded == {100: injected_texts[100], 102: unique_text, 103: redacted}
    assert sum(piece["start"] == 0 for piece in outputs["packing"]) == len(
        outputs["secret_scan"]
    )
    retained_ids = [row["doc_id"] for row in outputs["secret_scan"]]
    assert [
        retained_ids.count(doc_id) for doc_id in (None, 1, 2, 9, 10, 11, 2**62)
    ] == [2, 0, 0, 1, 0, 2, 1]


def test_passage_dedup_shuffle_size_is_proportional_to_corpus_size(spark, monkeypatch):
    original_leads = passage_dedup._leads
    shuffled_words = []

    def leads_spy(excerpts_df, *args):
        shuffled_words.append(
            excerpts_df.groupBy().sum("excerpt_words").first()[0] or 0
        )
        return original_leads(excerpts_df, *args)

    monkeypatch.setattr(passage_dedup, "_leads", leads_spy)
    # Synthetic spam: a word run shared by half the documents, next to one shared by only two.
    texts = [(n, f"word{n} " * 45) for n in range(300)]
    texts += [
        (300 + n, "spam " * 30 + f"word{n} " * 15 + "eggs " * 30) for n in range(300)
    ]
    deduped_df = corpus_pipeline.remove_duplicate_passages(
        spark, documents(spark, texts), ""
    )
    assert {row["doc_id"]: row["text"] for row in collect_rows(deduped_df)} == dict(
        texts
    )
    assert sum(shuffled_words) < 16 * sum(len(text.split()) for _, text in texts)


@pytest.fixture
def screened_words(monkeypatch) -> list[int]:
    """Record the word count of each shuffle that groups candidate sources with query texts."""
    original_map_groups = tasks.map_groups
    word_counts = []

    def map_groups_spy(df, *args):
        if "excerpt" in df.columns:
            word_counts.append(
                (df.agg(F.sum(F.length("excerpt"))).first()[0] or 0) // 4
            )
        return original_map_groups(df, *args)

    monkeypatch.setattr(tasks, "map_groups", map_groups_spy)
    return word_counts


def check_prefixed_duplicates_removed(spark, prefix: str) -> int:
    """Assert that duplicates are removed but their prefixes remain; return the corpus word count."""
    texts = [(n, generate_text(n, 60)) for n in range(100)]
    texts += [(100 + n, f"{prefix} <{n}> {text}") for n, text in texts]
    deduped_df = corpus_pipeline.remove_duplicate_passages(
        spark, documents(spark, texts), ""
    )
    expected = {n: text if n < 100 else f"{prefix} <{n - 100}> " for n, text in texts}
    assert {row["doc_id"]: row["text"] for row in collect_rows(deduped_df)} == expected
    return sum(len(text.split()) for _, text in texts)


def test_context_of_common_line_is_not_shuffled_once_per_seed(spark, screened_words):
    n_words = check_prefixed_duplicates_removed(spark, generate_text("line", 40))
    assert 0 < sum(screened_words) < 2 * n_words


def test_excerpts_exceeding_corpus_size_are_shuffled_in_batches(
    spark, monkeypatch, screened_words
):
    original_leads = passage_dedup._leads
    fetched_words = []

    def leads_spy(excerpts_df, *args):
        fetched_words.append(excerpts_df.groupBy().sum("excerpt_words").first()[0] or 0)
        return original_leads(excerpts_df, *args)

    monkeypatch.setattr(passage_dedup, "_leads", leads_spy)
    monkeypatch.setattr(passage_dedup, "_TILE_WORDS", 2**11)
    monkeypatch.setattr(passage_dedup, "_LEAST_WAVE_WORDS", 1, raising=False)
    n_words = check_prefixed_duplicates_removed(spark, generate_text("line", 13))
    for shuffled_words in fetched_words, screened_words:
        assert max(shuffled_words) < 2 * n_words < sum(shuffled_words)


def test_excerpt_seeds_count_towards_batch_size(spark, monkeypatch):
    original_map_groups = tasks.map_groups
    shuffled_bytes = []

    def map_groups_spy(df, *args):
        if "excerpt" in df.columns:
            row_bytes = F.length("excerpt") + 16 * F.size("seeds")
            shuffled_bytes.append(df.agg(F.sum(row_bytes)).first()[0] or 0)
        return original_map_groups(df, *args)

    monkeypatch.setattr(tasks, "map_groups", map_groups_spy)
    monkeypatch.setattr(passage_dedup, "_LEAST_WAVE_WORDS", 1)
    originals = {n: generate_text(n, 60) for n in range(400)}
    prefixes = {
        400 + n: f"{generate_text(f'line {n % 10}', 40)} <{n}> " for n in originals
    }
    texts = originals | {
        n: prefix + originals[n - 400] for n, prefix in prefixes.items()
    }
    deduped_df = corpus_pipeline.remove_duplicate_passages(
        spark, documents(spark, texts.items()), ""
    )
    assert {
        row["doc_id"]: row["text"] for row in collect_rows(deduped_df)
    } == originals | prefixes
    assert (
        0
        < max(shuffled_bytes) // 4
        < 2 * sum(len(text.split()) for text in texts.values())
    )


def test_staged_source_files_are_deleted_between_search_rounds(spark, monkeypatch):
    original_leads = passage_dedup._leads
    staged_files = []
    leftover_counts = []

    def leads_spy(excerpts_df, sources_df, *args):
        leftover_counts.append(sum(file.exists() for file in staged_files))
        staged_files.extend(Path(urlparse(uri).path) for uri in sources_df.inputFiles())
        return original_leads(excerpts_df, sources_df, *args)

    monkeypatch.setattr(passage_dedup, "_leads", leads_spy)
    check_prefixed_duplicates_removed(spark, generate_text("line", 13))
    assert staged_files and leftover_counts == [0, 0, 0]


def test_empty_input_produces_empty_outputs(spark, tmp_path):
    assert not any(run(spark, [], tmp_path).values())
