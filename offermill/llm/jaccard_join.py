"""Exact Jaccard similarity self-join on word shingles, using signature trees.

1. Deduplicate documents with identical shingle sets into one set with a copy count.
2. Partition the sets into blocks of bounded size, aiming to co-locate sets that share a rare
   shingle. The block assignment affects performance only, never the result.
3. Pair two blocks in a tile only if their prefixes share a shingle (see ``shingle_prefixes``), and
   include only the sets that contain such a shingle. Each pair of sets belongs to at most one tile.
   Highly similar sets that span many blocks need no tiles among themselves (see ``tiling``).
4. In each tile, build a signature tree per side and traverse both together. Emit a link count per
   set and a spanning forest instead of the matching pairs.
5. Merge the spanning forests into connected components.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.llm import arrays, components, tasks, words
from offermill.llm.documents import (
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    wrap_with_doc_key,
    join_results,
)
from offermill.llm.hot_keys import aggregate_by_key
from offermill.llm.shingle_prefixes import PrefixFilter
from offermill.llm.signature_tree import SignatureTree, build_bitmaps
from offermill.llm.staging import ScratchDir, keep
from offermill.llm.tiling import TilePlanner


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Only ASCII letters are lowercased. A text shorter than one shingle is treated as a single
    shingle, and a text that is null or has no words is never linked. Long texts are not truncated,
    and the threshold is inclusive. Every row is a separate document, even if its id is null or
    duplicated. Empty input produces empty output. Words and shingles are compared by hash.
    """

    shingle_words: int = 5
    percent: int = 80
    block_shingles: int = 2**18

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_shingles, component_id and n_links for each row, dropping other columns.

        component_id is the minimum id in the connected component, or null if all its ids are null.
        n_links is the number of other rows linked directly, including exact duplicates.
        """
        return self._classified(docs).select(
            "doc_id", "n_shingles", "component_id", "n_links"
        )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the lowest id (nulls last) in each connected component, unchanged.

        Ties are broken by content hash. Rows without words are always kept.
        """
        linked_docs = self._classified(docs).filter(F.col("n_links") > 0)
        linked_docs = linked_docs.withColumn(
            "doc_key", F.coalesce("doc_id", F.lit(NULL_ID_SENTINEL))
        )
        min_keys = aggregate_by_key(
            linked_docs, "root", first=F.min(F.struct(*DOC_KEY_COLUMNS))
        )
        is_kept = F.max(F.struct(*DOC_KEY_COLUMNS) == F.col("first")).alias("stays")
        keep_flags = (
            linked_docs.join(min_keys, "root")
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(is_kept, F.count("*").alias("rows"))
        )
        flagged_docs = join_results(
            wrap_with_doc_key(docs), keep(keep_flags, "near-duplicates")
        )
        unique_docs = flagged_docs.filter("stays IS NULL OR stays AND rows = 1")
        min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        deduped_docs = (
            flagged_docs.filter("stays AND rows > 1")
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(min_hash_row)
        )
        return unique_docs.select("row.*").union(deduped_docs.select("row.*"))

    def _classified(self, docs: DataFrame) -> DataFrame:
        prefix_filter = PrefixFilter(self.shingle_words, self.percent)
        planner = TilePlanner(self.shingle_words, self.percent, self.block_shingles)
        with ScratchDir(docs.sparkSession, "jaccard-join") as scratch:
            bundles = scratch.table(prefix_filter.bundles(docs))
            candidates = prefix_filter.candidates(bundles, scratch).groupBy("digest")
            sets = scratch.table(
                candidates.agg(
                    F.min("member").alias("node"),
                    F.min("doc_id").alias("least_id"),
                    F.count("*").alias("copies"),
                    *[
                        F.first(name).alias(name)
                        for name in ("n_shingles", "codes", "prefix")
                    ],
                )
            )
            tile_assignments, inner_links = planner.plan(sets, scratch)
            tiles = tile_assignments.join(
                sets.select("node", "copies", "codes"), "node"
            )
            result_schema = "node long, root long, partners long"
            tile_links = tasks.map_groups(
                tiles, ["low", "high"], self._join_tile, result_schema
            )
            clusters = _merge_tile_components(
                sets, scratch.table(tile_links.union(inner_links)), scratch
            )
            members = (
                prefix_filter.members(bundles)
                .join(clusters, "digest", "left")
                .drop("digest")
            )
            singleton_defaults = {"component_id": F.col("doc_id"), "n_links": F.lit(0)}
            filled_columns = {
                name: F.coalesce(name, value)
                for name, value in singleton_defaults.items()
            }
            return keep(members.withColumns(filled_columns), "jaccard-classes")

    def _join_tile(self, tile: pa.RecordBatch) -> list:
        """Return the node, tile-local root and linked document count of each linked set in a tile."""
        tile = tile.sort_by("node")
        is_high = tile["is_high"].to_numpy(zero_copy_only=False)
        side_rows = [np.flatnonzero(mask) for mask in (~is_high, is_high) if mask.any()]
        if len(side_rows) == 1 and tile["low"][0] != tile["high"][0]:
            # Sets outside a core are replicated to all its blocks, even those with no prefix match.
            return [[], [], []]
        nodes = tile["node"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        codes, offsets = arrays.from_binary(tile["codes"], np.uint64)
        shingles, offsets = words.shingle_sets(codes, offsets, self.shingle_words)
        _, inverse, set_counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = (set_counts > 1)[inverse]
        bit_indices = (np.cumsum(set_counts > 1) - 1)[inverse[is_shared]]
        bitmaps = build_bitmaps(
            arrays.offsets_to_row_indices(offsets)[is_shared], bit_indices, len(tile)
        )
        trees = [
            SignatureTree(bitmaps[rows], np.diff(offsets)[rows]) for rows in side_rows
        ]
        roots = np.arange(len(tile))
        link_counts = np.zeros(len(tile), np.int64)
        for left, right in trees[0].join(trees[-1], self.percent):
            left = side_rows[0][left]
            right = side_rows[-1][right]
            np.add.at(link_counts, left, copy_counts[right])
            np.add.at(link_counts, right, copy_counts[left])
            components.union_components(roots, left, right)
        is_linked = link_counts > 0
        return [nodes[is_linked], nodes[roots[is_linked]], link_counts[is_linked]]


def _merge_tile_components(
    sets: DataFrame, tile_links: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Merge the per-tile results into a global root, component_id and n_links for each set."""
    edges = tile_links.filter(F.col("root") < F.col("node")).select("node", "root")
    n_links = F.coalesce("partners", F.lit(0)) + F.col("copies") - 1
    with_roots = (
        sets.join(
            tile_links.groupBy("node").agg(F.sum("partners").alias("partners")),
            "node",
            "left",
        )
        .join(components.build_star_forest(edges, scratch), "node", "left")
        .withColumns({"root": F.coalesce("root", "node"), "n_links": n_links})
    )
    labelled = with_roots.join(
        aggregate_by_key(with_roots, "root", component_id=F.min("least_id")), "root"
    )
    return labelled.select("digest", "root", "component_id", "n_links")
