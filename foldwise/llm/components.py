"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.joins import salted_lookup
from foldwise.runtime import reliable_checkpoint

EDGE_SCHEMA = "node long, root long"
BATCHES_PER_UNION_FIND = 100


class UnionFind:
    """Union-find over one task's sorted nodes. Reduces any number of edges to at most one per node."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.nodes = nodes
        self.roots = np.arange(len(nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the nodes at indices ``left`` with those at ``right``."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                self.roots, grandparents := self.roots[self.roots]
            ):
                self.roots = grandparents

    def stars(self) -> pa.Table:
        """Return an edge from each non-root node to its root, the smallest node in its component."""
        is_child = self.roots != np.arange(len(self.nodes))
        return pa.table(
            {"node": self.nodes[is_child], "root": self.nodes[self.roots[is_child]]}
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, BATCHES_PER_UNION_FIND):
        edges = pa.Table.from_batches(batch_group)
        nodes, node_indices = np.unique(
            np.concatenate([edges["node"], edges["root"]]), return_inverse=True
        )
        union_find = UnionFind(nodes)
        union_find.link(*np.split(node_indices, 2))
        yield from union_find.stars().to_batches()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_child)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n_links")
    )
    return degrees_df.where("is_child AND n_links > 1").isEmpty()


def _hook_and_jump(edges_df: DataFrame) -> DataFrame:
    """Point each node to its smallest neighbour's parent, and move its other edges to the parents of both endpoints."""
    parents_df = edges_df.groupBy("node").agg(F.min("root").alias("parent"))
    joined_df = salted_lookup(
        edges_df, parents_df.toDF("root", "above"), "root", spread_by="node"
    ).join(parents_df, "node")
    rewired_df = joined_df.selectExpr(
        "if(root = parent, node, parent) AS one", "coalesce(above, root) AS other"
    )
    return rewired_df.where("one != other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the edge list to its ``root``, the smallest node in its component.

    ``edges_df`` must have two non-null long columns. Each task contracts its own edges and pointer jumping merges
    the results, so path lengths at least halve per iteration. Each iteration is checkpointed to shared storage.
    """
    edges_df = edges_df.toDF("node", "root")
    while True:
        edges_df = reliable_checkpoint(
            edges_df.distinct().mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _hook_and_jump(edges_df)
