"""Partition a Jaccard similarity join into tiles so that each task's input is bounded.

Sets are grouped by ``home``, the smallest node id they share a prefix shingle with. A group too
large for one block is skewed and is hash-partitioned into parts. The number of tiles for all pairs
of parts would be quadratic in the group size, so the group's *core* is separated first: a clique of
sets so similar to a pivot that even the minimum possible overlap of any two meets the threshold.
Link counts within a core follow from its size, so its members are sent to tiles only for comparison
with non-members. The choice of homes and pivots affects performance only, not the result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.llm import arrays, tasks, words
from offermill.llm.hot_keys import aggregate_by_key
from offermill.llm.staging import ScratchDir

# Fixed cost added to each set's shingle count. Limits the number of tiny sets in a block.
_SET_OVERHEAD = 128


@dataclass(frozen=True)
class TilePlanner:
    """Plans the tiles of a Jaccard similarity join.

    ``width`` is the shingle width, ``percent`` the similarity threshold, and ``block_shingles``
    the target block size in shingles.
    """

    width: int
    percent: int
    block_shingles: int

    def plan(self, sets: DataFrame, scratch: ScratchDir) -> tuple[DataFrame, DataFrame]:
        """Return tile assignments (node, low, high, is_high) and core links (node, root, partners).

        A tile is identified by its low and high block ids. Any two sets whose prefixes share a
        shingle are either compared in exactly one tile or belong to the same core.
        """
        postings = scratch.table(_find_shared_postings(sets))
        homes = postings.groupBy("node", "n_shingles").agg(F.min("first").alias("home"))
        homes = scratch.table(self._split(homes))
        skewed_sets = homes.filter(F.col("parts") > 1).join(
            sets.drop("n_shingles"), "node"
        )
        cores = scratch.table(self._cores(skewed_sets))
        regrouped = (
            homes.join(cores.drop("home"), "node", "left")
            .withColumn("in_core", F.col("copies").isNotNull())
            .select(
                "node",
                "n_shingles",
                "in_core",
                F.xxhash64("home", "in_core").alias("home"),
            )
        )
        return _route_sets_to_blocks(
            postings, scratch.table(self._split(regrouped))
        ), _count_intra_core_links(cores)

    def _split(self, homes: DataFrame) -> DataFrame:
        """Add each group's partition count (``parts``) and each set's hash partition (``part``)."""
        n_parts = F.ceil(
            F.sum(F.col("n_shingles") + _SET_OVERHEAD) / self.block_shingles
        )
        with_counts = homes.join(aggregate_by_key(homes, "home", parts=n_parts), "home")
        return with_counts.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))

    def _cores(self, skewed_sets: DataFrame) -> DataFrame:
        """Find each skewed group's core, using a pivot built from part 0 and sent to every part."""
        first_parts = skewed_sets.filter(F.col("part") == 0).select(
            "home", "parts", "codes"
        )
        schema = "home long, parts long, pivot binary"
        part_ids = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        pivots = tasks.map_groups(first_parts, ["home"], self._pivot, schema)
        sets_and_pivots = skewed_sets.select(
            "home", "part", "node", "copies", "codes"
        ).unionByName(
            pivots.select("home", part_ids, "pivot"), allowMissingColumns=True
        )
        schema = "home long, node long, copies long"
        return tasks.map_groups(
            sets_and_pivots, ["home", "part"], self._near_pivot, schema
        )

    def _pivot(self, batch: pa.RecordBatch) -> list:
        """Build a pivot from the shingles that occur in a majority of the sets.

        For edited copies of a text, these are the shingles of the original.
        """
        shingles, _ = words.shingle_sets(
            *arrays.from_binary(batch["codes"], np.uint64), self.width
        )
        distinct, counts = arrays.count_sorted(np.sort(shingles))
        return [
            batch["home"][:1],
            batch["parts"][:1],
            [distinct[2 * counts > len(batch)].tobytes()],
        ]

    def _near_pivot(self, batch: pa.RecordBatch) -> list:
        """Return the sets in one part that belong to the core, or none if there is no pivot."""
        pivot = np.frombuffer(
            b"".join(batch["pivot"].drop_null().to_pylist()), np.uint64
        )
        members = batch.filter(batch["node"].is_valid())
        if len(members):
            codes, offsets = arrays.from_binary(members["codes"], np.uint64)
            shingles, offsets = words.shingle_sets(codes, offsets, self.width)
            overlaps = np.diff(
                arrays.lengths_to_offsets(np.isin(shingles, pivot))[offsets]
            )
            in_core = select_guaranteed_clique(
                overlaps, np.diff(offsets), len(pivot), self.percent
            )
            members = members.filter(in_core)
        return members.select(["home", "node", "copies"]).columns


def select_guaranteed_clique(
    overlaps: np.ndarray, sizes: np.ndarray, pivot_size: int, percent: int
) -> np.ndarray:
    """Return a mask of the sets whose overlap with a pivot guarantees that they all match pairwise.

    Sets a and b match if ``(100 + percent) * intersection >= percent * (sizes[a] + sizes[b])``, and
    their intersection is at least ``overlaps[a] + overlaps[b] - pivot_size``. A set is selected if
    it satisfies its half of the combined inequality.
    """
    return (100 + percent) * (2 * overlaps - pivot_size) >= 2 * percent * sizes


def _find_shared_postings(sets: DataFrame) -> DataFrame:
    """Return postings for shingles in multiple prefixes, with the smallest node id as ``first``."""
    postings = sets.select("node", "n_shingles", F.explode("prefix").alias("shingle"))
    shingle_stats = aggregate_by_key(
        postings, "shingle", first=F.min("node"), holders=F.count("*")
    )
    return postings.join(shingle_stats.filter(F.col("holders") > 1), "shingle")


def _route_sets_to_blocks(postings: DataFrame, assignments: DataFrame) -> DataFrame:
    """Route each set to every block that has one of its prefix shingles, except its own core's.

    The shingle index stores a whole core as one entry, which only non-members expand into blocks.
    """
    in_core = F.col("in_core")
    block = F.col("home").bitwiseXOR(F.col("part"))
    entry = F.struct(
        F.when(in_core, F.col("home")).otherwise(block).alias("first_block"),
        F.when(in_core, F.col("parts")).otherwise(1).alias("blocks"),
    )
    assignments = assignments.select(
        "node", "in_core", block.alias("block"), entry.alias("entry")
    )
    block_postings = postings.select("node", "shingle").join(assignments, "node")
    shingle_index = aggregate_by_key(
        block_postings, "shingle", entries=F.collect_set("entry")
    )
    other_block = F.col("first_block").bitwiseXOR(F.col("part"))
    return (
        block_postings.join(shingle_index, "shingle")
        .withColumn("reached", F.explode("entries"))
        .filter(~in_core | (F.col("reached") != F.col("entry")))
        .select("node", "block", "reached.*")
        .distinct()
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "node",
            F.least("block", other_block).alias("low"),
            F.greatest("block", other_block).alias("high"),
            (F.col("block") > other_block).alias("is_high"),
        )
    )


def _count_intra_core_links(cores: DataFrame) -> DataFrame:
    """Count each core member's links: one per document in the core's other sets."""
    totals = aggregate_by_key(
        cores, "home", root=F.min("node"), documents=F.sum("copies")
    )
    partners = (F.col("documents") - F.col("copies")).alias("partners")
    return cores.join(totals, "home").select("node", "root", partners)
