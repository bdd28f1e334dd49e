"""Connected components of a graph, computed by iterative contraction.

In each iteration, every node is merged into the minimum of itself and its neighbours. Odd
iterations order nodes by a freshly seeded hash, which reduces the node count by a constant factor
for any graph shape (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
Even iterations order by id, which resolves the most common shapes in one step: cliques, and stars
centred on their smallest id. A high-degree node's neighbours are only aggregated, never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from schedule_audit.cluster import materialize, materialize_with_cleanup
from schedule_audit.operators.joins import lookup_join


def connected_components(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Label each non-isolated `node` with its `component`, the id of a representative node.

    `edges` holds bigint node ids in `a` and `b`. Each non-null value of `keys` is a separate graph.
    """
    return materialize_with_cleanup(
        edges.sparkSession, lambda: _contract_graph(edges, keys)
    )


def _contract_graph(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    graph = _simplify_graph(edges, keys)
    leader_history: list[DataFrame] = []
    while not leader_history or not graph.isEmpty():
        leaders = materialize(_choose_leaders(graph, keys, seed=len(leader_history)))
        contracted = _relabel(_relabel(graph, "a", leaders, keys), "b", leaders, keys)
        graph = _simplify_graph(contracted, keys)
        leader_history.append(leaders)
    labels = leader_history.pop()
    for leaders in reversed(leader_history):
        labels = _relabel(leaders, "component", labels, keys)
    return labels


def with_component(
    df: DataFrame, node_col: str, labels: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the `component` of each row's node. An isolated node is its own component."""
    return _relabel(
        df.withColumn("component", col(node_col)), "component", labels, keys
    )


def _simplify_graph(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize(edges.filter("a <> b").select(*keys, *endpoints).distinct())


def _choose_leaders(graph: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    def get_priority(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col) if seed % 2 else col(node_col)

    edge_leader = when(get_priority("a") < get_priority("b"), col("a")).otherwise(
        col("b")
    )
    return (
        graph.select(
            *keys, explode(array("a", "b")).alias("node"), edge_leader.alias("leader")
        )
        .groupBy(*keys, "node")
        .agg(min_by("leader", get_priority("leader")).alias("component"))
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, keys: Sequence[str]
) -> DataFrame:
    lookup = labels.select(
        *keys, col("node").alias(column), col("component").alias("_label")
    )
    relabelled = lookup_join(df, lookup, [*keys, column])
    return relabelled.withColumn(column, coalesce("_label", column)).drop("_label")
