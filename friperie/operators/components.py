"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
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

from friperie.operators.joins import join_lookup
from friperie.sources.scratch import checkpoint, materialize


def star_edges(df: DataFrame, keys: Sequence[str], node_column: str) -> DataFrame:
    """Build edges (`a`, `b`) from each key's minimum node to its other nodes, avoiding all pairs."""
    hubs = df.groupBy(*keys).agg(
        F.min(node_column).alias("a"), count("*").alias("size")
    )
    hubs = hubs.filter(col("size") > 1)
    edges = join_lookup(df, hubs, keys, "inner", nulls_match=True)
    return edges.select("a", col(node_column).alias("b")).filter(col("a") != col("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with a representative node as its `component`.

    Each iteration assigns every node to the node with the lowest priority value among itself and
    its neighbours, then contracts the edges between the resulting clusters. Hashed priorities
    shrink any graph by a constant fraction, so a chain of n nodes takes O(log n) iterations, each
    over fewer edges than the last.
    """
    # Materialize the edges because a checkpoint retains its size estimate. The joins would cube
    # that estimate on every iteration, until query planning took longer than execution.
    edges = materialize(edges, "edges")
    leader_mappings = [checkpoint(_elect_leaders(edges, 0))]
    while not (
        edges := materialize(_contract_edges(edges, leader_mappings[-1]), "edges")
    ).isEmpty():
        leader_mappings.append(checkpoint(_elect_leaders(edges, len(leader_mappings))))
    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        parent_labels = labels.toDF("component", "merged")
        labels = join_lookup(leaders, parent_labels, ["component"]).select(
            "node", coalesce("merged", "component").alias("component")
        )
    return labels


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    # The first iteration uses node ids as priorities, contracting each star to its minimum node.
    def priority(name: str):
        return xxhash64(lit(seed), name) if seed else col(name)

    edge_leader = when(priority("a") <= priority("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), edge_leader.alias("leader")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", priority("leader")).alias("component")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    edges = join_lookup(edges, leaders.toDF("a", "new_a"), ["a"], "inner")
    edges = join_lookup(edges, leaders.toDF("b", "new_b"), ["b"], "inner")
    return (
        edges.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
