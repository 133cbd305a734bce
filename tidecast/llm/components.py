"""Connected components of a graph given as an edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from tidecast.operators.skew import join_lookup
from tidecast.workspace import ScratchTables, materialize


def spanning_edges(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an adjacency matrix between two ID arrays to one edge per ID, preserving connectivity.

    Returns the IDs that have an edge, in ascending order, and the smallest ID in each one's component.
    """
    ids, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    rows, columns = np.nonzero(adjacency)
    endpoints = np.stack([inverse[rows], inverse[len(left) + columns]])
    has_edge = np.bincount(endpoints.ravel(), minlength=len(ids)) > 0
    return ids[has_edge], ids[union_roots(np.arange(len(ids)), endpoints)[has_edge]]


def union_roots(roots: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Union the ``endpoints`` of new edges into ``roots``, and return the smallest index in each node's component."""
    roots, endpoints = roots.copy(), roots[endpoints]
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return roots


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. The first two columns define the edges.

    Root nodes are omitted from the output. Each round hooks every node to its smallest neighbour, shortcuts
    hooks to the grandparent, and moves all other edges to their endpoints' parents (Liu and Tarjan, 2019).
    This takes at most O(log^2 n) rounds, never increases the edge count, and never collects adjacency lists.
    """
    with ScratchTables("components") as scratch:
        edges = scratch.store(
            _canonicalise_edges(edge_list, edge_list[0], edge_list[1], lit(True))
        )
        while True:
            edge_count, any_changed = edges.agg(count("*"), F.max("moved")).first()
            if not any_changed:
                return materialize(
                    edges.select("node", col("lower").alias("root")), "components"
                )
            parents = edges.groupBy("node").agg(F.min("lower").alias("parent"))
            joined = join_lookup(edges, parents, ["node"], size=edge_count)
            joined = join_lookup(
                joined,
                parents.toDF("lower", "lower_parent"),
                ["lower"],
                "left",
                edge_count,
            )
            is_hook = col("lower") == col("parent")
            src = when(is_hook, col("node")).otherwise(col("parent"))
            changed = ~is_hook | col("lower_parent").isNotNull()
            edges = scratch.store(
                _canonicalise_edges(
                    joined, src, coalesce("lower_parent", "lower"), changed
                ),
                edges,
            )


def _canonicalise_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    """Deduplicate edges, drop self-loops, and orient each edge from its larger endpoint to its smaller one."""
    endpoints = [greatest(src, dst).alias("node"), least(src, dst).alias("lower")]
    return df.filter(src != dst).groupBy(*endpoints).agg(F.max(changed).alias("moved"))
