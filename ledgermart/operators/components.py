"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into its leader: the node with the lowest hash among itself and
its neighbours. The graph shrinks by a constant factor regardless of topology, so even a long chain
needs few iterations, and each iteration is cheaper than the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ledgermart.operators.skew import lookup
from ledgermart.operators.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component`, given undirected edges in columns `a` and `b`.

    A component is identified by one of its node IDs. Nodes with only self-loops are omitted.
    """
    leader_mappings = []
    active_edges = stage(_normalize_edges(edges))
    while not active_edges.isEmpty():
        leaders = stage(_select_leaders(active_edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        relabelled = _replace_with_leader(
            active_edges, leaders, "a", spread_by="b", probe=active_edges
        )
        active_edges = stage(
            _normalize_edges(
                _replace_with_leader(
                    relabelled, leaders, "b", spread_by="a", probe=active_edges
                )
            )
        )

    if not leader_mappings:
        return active_edges.toDF("node", "component")
    labels = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        labels = stage(
            _replace_with_leader(
                mapping, labels, "leader", spread_by="node", probe=mapping
            )
        )
    return labels.select("node", col("leader").alias("component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("id"))
        for endpoint in "ab"
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(a, b).alias("lowest")
    )
    return candidates.groupBy("node").agg(F.min("lowest")["id"].alias("leader"))


def _replace_with_leader(
    df: DataFrame, leaders: DataFrame, node_col: str, spread_by: str, probe: DataFrame
) -> DataFrame:
    """Replace each node in `node_col` with its leader, if it has one."""
    leader_lookup = leaders.select(
        col("node").alias(node_col), col("leader").alias("_next")
    )
    joined = lookup(df, leader_lookup, [node_col], spread_by=spread_by, probe=probe)
    return joined.withColumn(node_col, coalesce("_next", node_col)).drop("_next")
