import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from offermill.llm import queries
from offermill.llm.components import build_star_forest
from offermill.llm.jaccard_join import JaccardJoin
from offermill.llm.signature_tree import SignatureTree, build_bitmaps
from offermill.llm.staging import ScratchDir
from offermill.llm.tiling import TilePlanner, select_guaranteed_clique
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    perturb_text,
    make_edge_case_texts,
    generate_text,
    get_shingles,
    read_stored_texts,
)


def brute_force_jaccard_join(texts, threshold_percent=80, width=5) -> list[dict]:
    shingle_sets = [get_shingles(text, width) for _, text in texts]
    inverted_index = defaultdict(list)
    neighbors = defaultdict(set)
    for row, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row)
    overlaps = Counter(
        pair for rows in inverted_index.values() for pair in combinations(rows, 2)
    )
    for (left, right), overlap in overlaps.items():
        if 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            neighbors[left].add(right)
            neighbors[right].add(left)
    result = []
    for row, (doc_id, _) in enumerate(texts):
        visited, frontier = set(), {row}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - visited
        member_ids = [texts[node][0] for node in visited if texts[node][0] is not None]
        counts = {"n_shingles": len(shingle_sets[row]), "n_links": len(neighbors[row])}
        result.append(
            {"doc_id": doc_id, "component_id": min(member_ids, default=None), **counts}
        )
    return result


def test_clusters_match_brute_force(spark, texts):
    assert_same_rows(
        collect_rows(JaccardJoin().classes(documents(spark, texts))),
        brute_force_jaccard_join(texts),
    )


def test_distinguishes_words_with_colliding_lower_hash_bits(spark):
    # Synthetic IDs, chosen because the lower 32 bits of their hashes collide.
    colliding_ids = ("item-152730", "item-199346")
    prefix = generate_text("longer", 14)
    texts = [f"see {item_id}" for item_id in colliding_ids]
    texts += [
        f"{prefix} {item_id} a b c d {n}" for n, item_id in enumerate(colliding_ids)
    ]
    texts = list(enumerate(texts))
    actual = collect_rows(JaccardJoin().classes(documents(spark, texts)))
    assert not any(row["n_links"] for row in actual)
    assert_same_rows(actual, brute_force_jaccard_join(texts))


def test_near_duplicate_query_matches_brute_force(spark, typical_dir):
    actual = collect_rows(queries.find_near_duplicate_clusters(spark, typical_dir))
    assert_same_rows(actual, brute_force_jaccard_join(read_stored_texts(typical_dir)))


@pytest.mark.parametrize("percent", [50, 80])
def test_finds_all_matches_across_blocks(spark, percent):
    """Cover a large near-duplicate cluster, a long chain, boilerplate, and pairs at and just below the threshold."""
    base_text = generate_text(0, 150)
    chain_words = generate_text(1, 700).split()
    boilerplate = generate_text(2, 60)
    corpus = [
        perturb_text(base_text, random.Random(n).choice([40, 75, 150]), n)
        for n in range(120)
    ]
    corpus += [base_text] * 30 + [
        " ".join(chain_words[n : n + 100]) for n in range(0, 600, 8)
    ]
    corpus += [f"{boilerplate} {generate_text(100 + n, n % 15)}" for n in range(60)]
    corpus += [" ".join(generate_text(3, 104).split()[:n]) for n in (104, 84)]
    corpus += [" ".join(generate_text(4, 104).split()[:n]) for n in (104, 83)]
    texts = list(zip(random.Random(0).sample(range(10_000), len(corpus)), corpus))
    clusters_df = JaccardJoin(percent=percent, block_shingles=3_000).classes(
        documents(spark, texts)
    )
    assert_same_rows(
        collect_rows(clusters_df), brute_force_jaccard_join(texts, percent)
    )


def test_clique_members_are_assigned_to_tiles_only_to_compare_with_non_members(
    spark, monkeypatch
):
    """The clique spans about 30 blocks, so tiling every block pair would take 9,000 assignments."""
    base_text = generate_text(0, 150)
    original_plan = TilePlanner.plan
    assignment_counts = []

    def plan_spy(*args):
        tile_plan = original_plan(*args)
        assignment_counts.append(tile_plan[0].count())
        return tile_plan

    monkeypatch.setattr(TilePlanner, "plan", plan_spy)
    variants = [perturb_text(base_text, 150, n) for n in range(300)] + [
        perturb_text(base_text, 60, n) for n in range(4)
    ]
    texts = list(enumerate(variants + variants[:20] + [base_text] * 5))
    clusters_df = JaccardJoin(block_shingles=3_000).classes(documents(spark, texts))
    assert_same_rows(collect_rows(clusters_df), brute_force_jaccard_join(texts))
    assert assignment_counts[0] < 5 * len(variants)


@given(
    st.lists(st.sets(st.integers(0, 49), max_size=9), min_size=2), st.integers(1, 100)
)
def test_all_pairs_in_guaranteed_clique_meet_threshold(diffs, threshold_percent):
    pivot = set(range(40))
    sets = [pivot ^ diff for diff in diffs]
    overlaps, sizes = np.array(
        [(len(candidate & pivot), len(candidate)) for candidate in sets]
    ).T
    clique_indices = np.flatnonzero(
        select_guaranteed_clique(overlaps, sizes, len(pivot), threshold_percent)
    )
    for left, right in combinations([sets[n] for n in clique_indices], 2):
        assert 100 * len(left & right) >= threshold_percent * len(left | right)


def test_drop_near_duplicates_keeps_one_unchanged_row_per_cluster(spark):
    docs_df = documents(spark, make_edge_case_texts())
    expected = [row for row in collect_rows(docs_df) if row["doc_id"] not in (5, 10)]
    expected.remove(next(row for row in expected if row["doc_id"] == 9))
    deduped_df = JaccardJoin().drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(collect_rows(deduped_df), expected)


def test_signature_tree_join_matches_nested_loop_join():
    rng = random.Random(0)
    base_sets = [set(rng.sample(range(300), rng.randint(1, 60))) for _ in range(8)]
    left, right = (
        [rng.choice(base_sets) | set(rng.sample(range(300), 3)) for _ in range(count)]
        for count in (90, 11)
    )

    def build_tree(sets):
        set_indices, bits = np.array(
            [(n, bit) for n, bits in enumerate(sets) for bit in bits]
        ).T
        return SignatureTree(
            build_bitmaps(set_indices, bits, len(sets)), np.array([*map(len, sets)])
        )

    actual = [
        pair
        for batch in build_tree(left).join(build_tree(right), 80)
        for pair in zip(*batch)
    ]
    pairs = product(enumerate(left), enumerate(right))
    expected = [
        (i, j) for (i, a), (j, b) in pairs if 100 * len(a & b) >= 80 * len(a | b)
    ]
    assert expected and sorted(actual) == expected


def test_star_forest_maps_path_and_hub_nodes_to_component_minimum(spark):
    path = random.Random(0).sample(range(500), 500)
    pairs = [*zip(path, path[1:]), *((9_999, spoke) for spoke in range(1_000, 1_300))]
    edges_df = spark.createDataFrame(
        [(max(p), min(p)) for p in pairs], "node long, root long"
    )
    with ScratchDir(spark, "test") as scratch:
        actual = sorted(map(tuple, build_star_forest(edges_df, scratch).collect()))
    expected_hub_edges = [(node, 1_000) for node in (*range(1_001, 1_300), 9_999)]
    assert actual == [(node, 0) for node in range(1, 500)] + expected_hub_edges
