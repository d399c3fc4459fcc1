"""Connected components, using union-find within a task and graph contraction across tasks."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.distributed import join_salted, stash


def find_local_roots(
    n_nodes: int, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest node id in each node's component. Edges are streamed, not retained."""
    parents = np.arange(n_nodes)
    for left, right in edge_batches:
        while len(left):
            left = _find_roots(parents, left)
            right = _find_roots(parents, right)
            left, right = left[left != right], right[left != right]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
    return _find_roots(parents, np.arange(n_nodes))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node in `edges`, pairs of distinct longs `a` and `b`.

    Each node is assigned to the node with the lowest hash among itself and its neighbours. The
    resulting clusters are contracted, and the process repeats until no edges remain. This takes a
    logarithmic number of iterations even on a path graph (Lacki, Mirrokni and Wlodarczyk, 2018).
    Each component is labelled with the id of one of its nodes.
    """
    edges, assignments = stash(edges, "edges"), []
    while not assignments or not edges.isEmpty():
        assignments.append(
            stash(_assign_clusters(edges, seed=len(assignments)), "clusters")
        )
        edges = stash(_contract_edges(edges, assignments[-1]), "edges")
    labels = assignments.pop()
    for assignment in reversed(assignments):
        label_mapping = labels.selectExpr("node AS component", "component AS merged")
        joined = join_salted(assignment, label_mapping, "component", ["node"])
        labels = joined.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return labels


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[roots], roots):
        parents[nodes] = roots = ancestors
    return roots


def _assign_clusters(edges: DataFrame, seed: int) -> DataFrame:
    # For a fixed seed the hash is a bijection on longs, so two nodes never tie.
    hash_expr = f"xxhash64({seed}, {{}})".format
    min_hash_node = f"if({hash_expr('a')} < {hash_expr('b')}, a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_node} AS offer"
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(offer, {hash_expr('offer')}) AS component")
    )


def _contract_edges(edges: DataFrame, clusters: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr("a", "b", "explode(array(a, b)) AS node")
    labelled = join_salted(endpoints, clusters, "node", ["a", "b"], "inner").groupBy(
        "a", "b"
    )
    pairs = labelled.agg(
        F.min("component").alias("low"), F.max("component").alias("high")
    )
    return pairs.filter("low != high").selectExpr("low AS a", "high AS b").distinct()
