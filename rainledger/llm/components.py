"""Connected components of a graph given as a table of edges."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from rainledger.llm.rows import stored
from rainledger.operators.joins import hot_key_finder_from_counts, lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every endpoint of the edges ``a``-``b`` with its connected component.

    Returns ``node`` and ``component``, a representative node of that component.

    Each round merges every node into its neighbour with the lowest random priority, shrinking even
    a long chain by a constant factor (local contraction; Łącki, Mirrokni and Włodarczyk, 2018).
    """
    leaders_by_round = []
    edges = _normalize_edges(edges)
    while not leaders_by_round or not edges.isEmpty():
        leaders = stored(_select_leaders(edges, seed=len(leaders_by_round)))
        leaders_by_round.append(leaders)
        hot_key_finder = hot_key_finder_from_counts(leaders, ["node"], "degree")
        for endpoint in ("a", "b"):
            lookup = leaders.select(
                col("node").alias(endpoint), col("leader").alias(f"new_{endpoint}")
            )
            edges = lookup_join(
                edges, lookup, [endpoint], spread_by=["a", "b"], hot=hot_key_finder
            )
        edges = _normalize_edges(
            edges.select(col("new_a").alias("a"), col("new_b").alias("b"))
        )

    labels = leaders_by_round.pop().select("node", col("leader").alias("component"))
    for leaders in reversed(leaders_by_round):
        leader_labels = labels.withColumnRenamed("node", "leader")
        joined = lookup_join(leaders, leader_labels, ["leader"], spread_by=["node"])
        labels = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest that links each node to the smallest node in its component."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
    is_leaf = parents != np.arange(len(nodes))
    return nodes[parents[is_leaf]], nodes[is_leaf]


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return stored(ordered.where(col("a") != col("b")).distinct())


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node_col: str):
        return xxhash64(node_col, lit(seed))

    candidate = when(priority("a") < priority("b"), col("a")).otherwise(col("b"))
    return (
        edges.select(explode(array("a", "b")).alias("node"), candidate.alias("winner"))
        .groupBy("node")
        .agg(
            min_by("winner", priority("winner")).alias("leader"),
            count("*").alias("degree"),
        )
    )
