import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from offermill.llm import arrays, dense_seeds, passage_dedup, queries
from offermill.llm.chaining import GAP_PENALTY, Match, align, chain_seeds
from offermill.llm.dense_seeds import DenseSeedFinder
from offermill.llm.passage_dedup import PassageDedup
from offermill.llm.screening import ExcerptIndex
from tests.helpers import assert_same_rows, index_by, collect_rows
from tests.llm.corpora import (
    documents,
    perturb_text,
    split_lowercase_words,
    make_edge_case_texts,
    generate_text,
    get_shingles,
    read_stored_texts,
    split_words,
)


def get_removed_word_indices(row: dict) -> set[int]:
    return {pos for span in row["removed"] for pos in range(span["start"], span["end"])}


def test_removes_later_duplicate_passages_and_preserves_unique_documents(
    spark, typical_dir
):
    report = index_by(
        "doc_id", collect_rows(queries.deduplicate_passages(spark, typical_dir))
    )
    seen_ngrams = set()
    seen_seeds = set()
    doc_ids_by_retained_ngram = defaultdict(set)
    for doc_id, text in sorted(read_stored_texts(typical_dir)):
        words, removed = split_lowercase_words(text), get_removed_word_indices(
            report[doc_id]
        )
        ngram_hashes = [
            hash(tuple(words[pos : pos + 50])) for pos in range(len(words) - 49)
        ]
        duplicate_positions = [
            pos
            for pos, ngram_hash in enumerate(ngram_hashes)
            if ngram_hash in seen_ngrams
        ]
        assert bool(removed) >= bool(duplicate_positions)
        if not get_shingles(text, 7) & seen_seeds:
            assert report[doc_id]["text"] == text
        retained_words = [
            word for pos, word in enumerate(split_words(text)) if pos not in removed
        ]
        assert split_words(report[doc_id]["text"]) == retained_words
        assert all(source_id < doc_id for source_id in report[doc_id]["source_ids"])
        for pos, ngram_hash in enumerate(ngram_hashes):
            if not removed or removed.isdisjoint(range(pos, pos + 50)):
                doc_ids_by_retained_ngram[ngram_hash].add(doc_id)
        seen_ngrams.update(ngram_hashes)
        seen_seeds |= get_shingles(text, 7)
    assert max(map(len, doc_ids_by_retained_ngram.values())) == 1


def test_handles_fuzzy_short_reordered_and_widely_shared_passages(spark):
    passage = generate_text("passage", 300)
    common_passage = generate_text("other", 80)
    fragmented_passage = generate_text("scrap", 52)

    def wrap_in_filler(seed, body):
        return f"{generate_text(f'{seed} before', 100)} <{seed} {body} {seed}> {generate_text(seed, 100)}"

    texts = {
        1: wrap_in_filler(1, f"{passage} {common_passage}"),
        2: wrap_in_filler(2, perturb_text(passage, 20)),
        3: wrap_in_filler(3, " ".join(passage.split()[100:150])),
        4: wrap_in_filler(4, " ".join(passage.split()[100:149])),
        5: wrap_in_filler(5, f"{common_passage} {passage}".upper()),
        6: wrap_in_filler(6, " ".join(fragmented_passage.split()[:49])),
        7: wrap_in_filler(7, " ".join(fragmented_passage.split()[3:])),
        8: wrap_in_filler(8, fragmented_passage),
        9: wrap_in_filler(9, fragmented_passage),
        10: wrap_in_filler(
            10, f"{common_passage} {generate_text('between', 200)} {common_passage}"
        ),
        11: wrap_in_filler(
            11, f"{generate_text('own', 60)} {generate_text('own', 60)}"
        ),
        **{n: wrap_in_filler(n, common_passage) for n in range(100, 400)},
    }
    report = index_by(
        "doc_id", collect_rows(PassageDedup().report(documents(spark, texts.items())))
    )
    removed = {doc_id: get_removed_word_indices(row) for doc_id, row in report.items()}
    assert all(report[n]["text"] == texts[n] for n in (1, 4, 6, 7, 8, 11))
    assert len(report[2]["removed"]) == 1 and set(range(110, 385)) <= removed[2] <= set(
        range(100, 410)
    )
    assert removed[3] == set(range(101, 151)) and removed[5] == set(range(101, 481))
    assert removed[9] == set(range(101, 153)) and report[9]["source_ids"] == [8]
    assert removed[10] == {*range(101, 181), *range(381, 461)}
    assert all(removed[n] == set(range(101, 181)) for n in range(100, 400))


def changed(text: str, positions) -> str:
    """Append "#" to the words at the given positions so they no longer match the originals."""
    return " ".join(
        f"{word}#" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def find_best_alignment(text: list[str], source: list[str]) -> range:
    """Return the word range of ``text`` in its best local alignment, using full Smith-Waterman."""
    best = (0, 0, 0)
    prev_row = [(0, 0)] * (len(source) + 1)
    for end, word in enumerate(text, 1):
        row = [(0, 0)]
        for source_word, diagonal, top in zip(source, prev_row, prev_row[1:]):
            from_diagonal = (
                diagonal[0] + (1 if word == source_word else -4),
                diagonal[1] + 1,
            )
            row.append(
                max(
                    (0, 0),
                    from_diagonal,
                    (top[0] - 5, top[1] + 1),
                    (row[-1][0] - 5, row[-1][1]),
                )
            )
        best, prev_row = max(best, (*max(row), end)), row
    return range(best[2] - best[1], best[2])


def test_removes_all_edited_passages_found_by_brute_force(spark):
    rng, texts, expected = random.Random(0), {}, {}
    for n, (length, edit_interval, trial) in enumerate(
        product((50, 60, 100), (20, 10, 7, 5), range(30))
    ):
        source = generate_text(f"source {n}", length)
        edited_copy = [
            perturb_text(source, edit_interval, n),
            changed(source, rng.sample(range(length), length // edit_interval)),
            changed(source, range(4, length, edit_interval)),
        ][trial % 3]
        texts[2 * n] = (
            f"{generate_text(f'a{n}', 30)} < {source} > {generate_text(f'b{n}', 30)}"
        )
        texts[2 * n + 1] = (
            f"{generate_text(f'c{n}', 30)} [ {edited_copy} ] {generate_text(f'd{n}', 30)}"
        )
        if (
            len(alignment := find_best_alignment(edited_copy.split(), source.split()))
            >= 50
        ):
            expected[2 * n + 1] = {31 + pos for pos in alignment}
    report = index_by(
        "doc_id", collect_rows(PassageDedup().report(documents(spark, texts.items())))
    )
    missed = [
        n
        for n, positions in expected.items()
        if not positions <= get_removed_word_indices(report[n])
    ]
    assert len(expected) > 200
    assert not missed, f"{len(missed)} of {len(expected)}"
    assert not any(row["removed"] for n, row in report.items() if n % 2 == 0)


def test_removes_edited_copies_despite_earlier_fragments_and_at_every_occurrence(spark):
    passage = generate_text("quoted", 60)
    repeated_passage = generate_text("repeated", 80)
    fragments = [
        " ".join(part) for part in (passage.split()[:49], passage.split()[11:])
    ]
    edited_copy = changed(repeated_passage, (20, 40, 60))
    texts = {
        **{
            n: f"<{n} {fragments[n % 2]} {n}> {generate_text(n, 30)}" for n in range(60)
        },
        60: passage,
        61: changed(passage, [30]),
        70: repeated_passage,
        71: f"{edited_copy} {generate_text('between', 300)} {edited_copy}",
    }
    report = collect_rows(PassageDedup().report(documents(spark, texts.items())))
    report = [row for row in report if row["removed"]]
    removals = {
        row["doc_id"]: (get_removed_word_indices(row), row["source_ids"])
        for row in report
    }
    assert removals == {
        61: (set(range(60)), [60]),
        71: ({*range(80), *range(380, 460)}, [70]),
    }


def test_shared_line_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    shared_line = generate_text("line", 13)
    original_leads = passage_dedup._leads
    excerpt_counts = []

    def leads_spy(excerpts_df, *args):
        excerpt_counts.append(excerpts_df.count())
        return original_leads(excerpts_df, *args)

    monkeypatch.setattr(passage_dedup, "_leads", leads_spy)
    texts = [(n, generate_text(n, 60)) for n in range(300)]
    texts += [(300 + n, f"{shared_line} {text}") for n, text in texts]
    report = collect_rows(PassageDedup().report(documents(spark, texts)))
    expected = {n: text if n < 300 else f"{shared_line} " for n, text in texts}
    assert {row["doc_id"]: row["text"] for row in report} == expected
    assert sum(excerpt_counts) < 20 * 300


@pytest.mark.parametrize("tile_words", [2**20, 2**12])
def test_finds_source_despite_hundreds_of_earlier_fragments(
    spark, monkeypatch, tile_words
):
    monkeypatch.setattr(passage_dedup, "_TILE_WORDS", tile_words)
    # Synthetic spam: runs of one repeated word, each below the minimum passage length.
    fragments = ["spam " * 40, "eggs " * 40]
    texts = {n: f"{fragments[n % 2]}{generate_text(n, 30)}" for n in range(1_200)}
    texts[2_000] = "spam " * 30 + "eggs " * 30
    texts |= {n: "spam " * 29 + f"edit{n} " + "eggs " * 30 for n in range(2_001, 2_101)}
    report = collect_rows(PassageDedup().report(documents(spark, texts.items())))
    removals = {
        row["doc_id"]: (row["text"], row["source_ids"])
        for row in report
        if row["removed"]
    }
    assert removals == {n: ("", [2_000]) for n in range(2_001, 2_101)}


def test_later_search_rounds_retain_only_candidate_source_text(spark, monkeypatch):
    original_leads = passage_dedup._leads
    source_word_counts = []

    def leads_spy(excerpts_df, sources_df, *args):
        source_word_counts.append(
            sources_df.agg(F.sum(F.length("codes"))).first()[0] // 4
        )
        return original_leads(excerpts_df, sources_df, *args)

    monkeypatch.setattr(passage_dedup, "_leads", leads_spy)
    # Synthetic texts: passages and their fragments, surrounded by filler unique to each document.
    bodies, expected = [], {}
    for n, n_fragments in enumerate([80, *[2] * 100]):
        passage = generate_text(f"passage {n}", 60)
        fragments = [
            " ".join(part) for part in (passage.split()[:49], passage.split()[11:])
        ]
        bodies += [*fragments * (n_fragments // 2), passage, changed(passage, [30])]
        expected[len(bodies) - 1] = set(range(301, 361)), [len(bodies) - 2]
    texts = [
        (n, " ".join([*[f"<{n}-{pos}" for pos in range(301)], body, *[f"{n}>"] * 30]))
        for n, body in enumerate(bodies)
    ]
    report = collect_rows(PassageDedup().report(documents(spark, texts)))
    report = [row for row in report if row["removed"]]
    assert {
        row["doc_id"]: (get_removed_word_indices(row), row["source_ids"])
        for row in report
    } == expected
    _, first_pruned_count, *later_counts = source_word_counts
    assert first_pruned_count <= 60 * len(texts)
    assert later_counts and max(later_counts) <= 60 * 82


def test_screening_keeps_every_excerpt_that_aligns():
    rng, n_aligned, n_dropped = random.Random(0), 0, 0

    def generate_repetitive_text() -> list[int]:
        runs = [[rng.randrange(12)] * rng.choice([1, 1, 3, 10, 30]) for _ in range(12)]
        return [word for run in runs for word in run]

    def apply_random_edits(text: list[int], edit_rate: float) -> list[int]:
        edits = [rng.choice([[], [99], [99, word]]) for word in text]
        parts = [
            edit if rng.random() < edit_rate else [word]
            for word, edit in zip(text, edits)
        ]
        return [word for part in parts for word in part]

    for _ in range(60):
        text = generate_repetitive_text()
        sources = [
            generate_repetitive_text(),
            generate_repetitive_text(),
            *[apply_random_edits(text, rate) for rate in (0.05, 0.15, 0.2, 0.3)],
        ]
        excerpt_index = ExcerptIndex(
            [np.uint32(source).tobytes() for source in sources],
            DenseSeedFinder(4, 50),
            5,
        )
        candidates = excerpt_index.prospects(
            np.uint32(text), np.ones(len(text), bool), len(sources)
        )
        n_dropped += len(sources) - len(candidates)
        for source_index, source in enumerate(sources):
            if len(alignment := find_best_alignment(text, source)) >= 50:
                n_aligned += 1
                covered = {
                    pos
                    for span in candidates[source_index]
                    for pos in range(len(text))[span]
                }
                assert set(alignment) <= covered
    assert n_aligned > 50 and n_dropped > 50


def test_only_texts_with_dense_seeds_are_searched_for_spans():
    rng = np.random.default_rng(0)
    finder = DenseSeedFinder(4, 50)

    def has_dense_seeds(mask: np.ndarray) -> bool:
        positions = np.flatnonzero(mask)
        scores = np.cumsum(
            [0, *[4 if step == 1 else min(5 - step, 0) for step in np.diff(positions)]]
        )
        return (
            (positions - positions[:, None] >= 36) & (scores >= scores[:, None])
        ).any()

    cases = product([0, 1, 37, 60, 400] * 30, [0, 0.03, 0.1, 0.2, 1])
    seed_masks = [rng.random(n_words) < density for n_words, density in cases]
    expected = [n for n, mask in enumerate(seed_masks) if has_dense_seeds(mask)]
    indices_with_spans = {
        n
        for n, mask in enumerate(seed_masks)
        if finder.stretches(np.flatnonzero(mask), True)
    }
    is_shared = np.concatenate(seed_masks)
    offsets = arrays.lengths_to_offsets([len(mask) for mask in seed_masks])
    assert finder._may_hold(is_shared, offsets).tolist() == expected
    assert (
        indices_with_spans <= set(expected)
        and 100 < len(indices_with_spans) <= len(expected) < 200
    )
    assert finder._may_hold(np.zeros_like(is_shared), offsets).tolist() == []


@pytest.mark.parametrize("hash_bits", [3, 14, 64])
def test_seeds_are_sorted_by_full_hash_then_position(hash_bits):
    rng = np.random.default_rng(0)
    hashes = rng.choice(rng.integers(2**hash_bits, size=300, dtype=np.uint64), 1_024)
    positions = np.flatnonzero(rng.random(len(hashes)) < 0.9)
    sorted_positions, sorted_hashes = dense_seeds._sort_by_hash(hashes, positions)
    assert list(zip(sorted_hashes, sorted_positions)) == sorted(
        zip(hashes[positions], positions)
    )


def test_fully_removes_long_copy_with_every_fifth_word_changed(spark):
    source = generate_text("long source", 1_504)
    texts = [(1, source), (2, changed(source, range(4, 1_504, 5)))]
    report = index_by(
        "doc_id", collect_rows(PassageDedup().report(documents(spark, texts)))
    )
    assert (report[1]["text"], report[2]["text"]) == (source, "")


def test_deduplicating_edge_case_rows_preserves_schema_and_other_data(spark):
    docs_df = documents(spark, make_edge_case_texts())
    shared_passage = generate_text("shared", 120)
    expected = [row for row in collect_rows(docs_df) if row["doc_id"] != 10]
    for row in expected:
        if row["doc_id"] != 7 and shared_passage in (row["text"] or ""):
            row["text"] = row["text"].replace(shared_passage, "").lstrip()
            row["n_chars"] = len(row["text"])
    deduped_df = PassageDedup().cut_repeats(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(collect_rows(deduped_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(PassageDedup().report(documents(spark, []))) == []


@pytest.mark.parametrize("seed", range(20))
def test_first_chain_score_matches_quadratic_chaining(seed):
    rng = random.Random(seed)
    seeds = [
        (pos, pos + rng.randrange(60))
        for pos in sorted(rng.sample(range(0, 900, 6), 40))
    ]

    def gap_cost(previous, current):
        return GAP_PENALTY * (
            current[0] - previous[0] - 5 + current[1] - previous[1] - 5
        )

    best_scores = []
    for current in seeds:
        predecessors = [
            (score, previous)
            for score, previous in zip(best_scores, seeds)
            if previous[1] + 5 <= current[1]
        ]
        best_scores.append(
            5
            + max(
                [
                    0,
                    *(
                        score - gap_cost(previous, current)
                        for score, previous in predecessors
                    ),
                ]
            )
        )
    chains = chain_seeds(seeds, 5)
    first_chain = chains[0]
    assert 5 * len(first_chain) - sum(
        map(gap_cost, first_chain, first_chain[1:])
    ) == pytest.approx(max(best_scores))
    assert sorted(match[:2] for chain in chains for match in chain) == seeds


def test_align_counts_edits_and_splits_at_unrelated_text():
    source = list(range(300))
    text = [-1, *range(20), -2, *range(21, 40), *range(42, 70), -3, -4, *range(70, 100)]
    text += [*range(-150, -50), *range(200, 260), -5]
    chain = [Match(1, 0, 7), Match(71, 70, 7), Match(211, 210, 7)]
    assert list(align(text, source, chain, 5, 6)) == [
        (1, 101, 0, 100, 5),
        (201, 261, 200, 260, 0),
    ]
