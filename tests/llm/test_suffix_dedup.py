import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offermill.llm import queries
from offermill.llm.deep_shallow import sort_suffixes
from offermill.llm.suffix_dedup import SuffixDedup
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import documents, perturb_text, generate_text, read_stored_texts


def brute_force_suffix_dedup(texts, window_size=400) -> list[dict]:
    encoded = [(text or "").encode() for _, text in texts]
    window_hashes = [
        [hash(b[i : i + window_size]) for i in range(len(b) - window_size + 1)]
        for b in encoded
    ]
    counts = Counter(h for doc_hashes in window_hashes for h in doc_hashes)
    result = []
    for (doc_id, _), data, doc_hashes in zip(texts, encoded, window_hashes):
        duplicate_mask = bytearray(len(data))
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
        removed_spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(data),
                "removed": removed_spans,
                "kept": kept_bytes,
            }
        )
    return result


def test_removed_bytes_match_brute_force(spark, texts):
    deduplicated_df = SuffixDedup().deduplicate(documents(spark, texts))
    assert_same_rows(collect_rows(deduplicated_df), brute_force_suffix_dedup(texts))


def test_query_matches_brute_force(spark, typical_dir):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in brute_force_suffix_dedup(read_stored_texts(typical_dir))
    ]
    assert_same_rows(collect_rows(queries.repeated_bytes(spark, typical_dir)), expected)


@pytest.mark.parametrize("crowd", [2, 2_048])
def test_handles_boundary_length_duplicates_and_skewed_anchors(spark, crowd):
    passage = generate_text(0, 400)
    long_text = generate_text(1, 25_000)
    samples = [
        f"{generate_text(n, n % 40)}<{n}{passage[n % 7 : 395 + n % 13]}{n}>"
        for n in range(2, 90)
    ]
    samples += [perturb_text(passage, 70, n) for n in range(20)]
    samples += [
        f"{marker}{generate_text(size, 90)[:size]}{marker}"
        for size in (399, 400)
        for marker in "[]"
    ]
    samples += [
        "a" * 400,
        "b" * 401,
        "abc" * 134 + "d",
        long_text,
        long_text[65_300:65_900],
        "é" * 70_000,
    ]
    samples += [
        generate_text(-1, 120)[:300],
        generate_text(-1, 120)[300:600],
        generate_text(-1, 120)[:600],
    ]
    texts = list(enumerate(samples))
    deduplicated_df = SuffixDedup(crowd=crowd).deduplicate(documents(spark, texts))
    assert_same_rows(collect_rows(deduplicated_df), brute_force_suffix_dedup(texts))


def test_handles_short_windows_over_binary_alphabet(spark):
    rng = random.Random(0)
    texts = [(n, "".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(200)]
    deduplicated_df = SuffixDedup(length=14, crowd=8).deduplicate(
        documents(spark, texts)
    )
    assert_same_rows(collect_rows(deduplicated_df), brute_force_suffix_dedup(texts, 14))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"a" * 37, b"ab" * 20, b"b", b"\0", b"\xff"]), min_size=1)
)
def test_suffix_and_lcp_arrays_match_brute_force(parts):
    text, depth = b"".join(parts), 100
    prefixes = [
        text[start : start + depth].ljust(depth, b"\0") for start in range(len(text))
    ]
    suffix_array, lcp = sort_suffixes(text, np.arange(len(text)), depth)
    assert suffix_array.tolist() == sorted(range(len(text)), key=prefixes.__getitem__)
    common_prefixes = [
        os.path.commonprefix([prefixes[a], prefixes[b]])
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert lcp.tolist() == [0, *map(len, common_prefixes)]
