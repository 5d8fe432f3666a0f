"""In-memory and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.llm.hot_keys import aggregate_by_key
from offermill.llm.staging import ScratchDir


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union node pairs in place in ``roots``, which maps each node to its component's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def build_star_forest(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Rewrite edges from ``node`` to a smaller ``root`` until each root is its component's minimum.

    Every non-root node then has exactly one edge. The large-star and small-star steps (Kiveris et
    al., 2014) never increase the edge count, and converge in a number of passes polylogarithmic in
    the component size. A node's neighbors are only aggregated to their minimum, never collected.
    """
    while not _is_star_forest(edges):
        edges = scratch.table(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to its minimum neighbor."""
    min_neighbors = aggregate_by_key(
        edges, "node", least=F.min("root")
    ).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbors, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    min_neighbors = aggregate_by_key(edges, "node", least=F.min("root"))
    child = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    new_edges = edges.join(min_neighbors, "node").select(
        child.alias("node"), F.col("least").alias("root")
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_child", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return node_stats.filter((F.col("is_child") == 1) & (F.col("n") > 1)).count() == 0
