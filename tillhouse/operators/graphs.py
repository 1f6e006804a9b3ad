"""Graph operators whose iteration count is logarithmic in the length of the longest path.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation
after an executor failure to one iteration. High-degree nodes are salted in every join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillhouse.operators.joins import key_join
from tillhouse.operators.skew import find_hot_keys, materialize_key_counts
from tillhouse.storage.scratch import materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with its `component`, the id of a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled as its
    lowest-hash neighbour, nodes with the same label are merged, and the graph shrinks by a constant
    factor per iteration. Nodes with no edge to another node are omitted.
    """
    contractions = []
    remaining_edges, metrics = materialize_with_metrics(
        _normalize_edges(edges.toDF("a", "b"))
    )
    while metrics["row_count"]:
        neighbours = _min_hash_neighbours(remaining_edges, seed=len(contractions))
        neighbours, hot_keys = materialize_key_counts(neighbours, "node", "degree")
        mapping = neighbours.drop("degree")
        contractions.append((mapping, hot_keys))
        for endpoint in ("a", "b"):
            relabelled = key_join(
                remaining_edges,
                mapping.toDF(endpoint, "component"),
                endpoint,
                "inner",
                hot_keys,
            )
            remaining_edges = relabelled.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        remaining_edges, metrics = materialize_with_metrics(
            _normalize_edges(remaining_edges)
        )

    labels = (
        contractions.pop()[0]
        if contractions
        else remaining_edges.toDF("node", "component")
    )
    for mapping, hot_keys in reversed(contractions):
        joined = key_join(
            mapping, labels.toDF("component", "final"), "component", hot=hot_keys
        )
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return undirected.filter("a != b").distinct()


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's degree and the lowest-hash node among itself and its neighbours."""
    endpoints = explode(array("a", "b"))
    neighbours = edges.withColumn("node", endpoints).withColumn("neighbour", endpoints)
    representative = min_by("neighbour", xxhash64(lit(seed), "neighbour"))
    degree = count_if(col("neighbour") != col("node"))
    return neighbours.groupBy("node").agg(
        representative.alias("component"), degree.alias("degree")
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve two-column (node, parent) edges, one per node, to `node`, `root` and `depth`.

    A node whose parent is null or unknown is a root. Nodes in or leading to a cycle get nulls.
    Uses pointer jumping: each iteration replaces an ancestor with that ancestor's ancestor,
    doubling the distance covered. While any unresolved node has a root, every iteration resolves
    at least one, so the search stops when an iteration makes no progress.
    """
    edges = edges.toDF("node", "ancestor")
    nodes = edges.select(col("node").alias("ancestor"), lit(True).alias("is_node"))
    has_parent = isnotnull("is_node")
    state = key_join(
        edges, nodes, "ancestor", hot=find_hot_keys(edges, "ancestor")
    ).select(
        "node",
        when(has_parent, col("ancestor")).otherwise(col("node")).alias("ancestor"),
        has_parent.cast("bigint").alias("depth"),
        has_parent.alias("is_open"),
    )
    prev_unresolved_count = None
    while True:
        state, metrics = materialize_with_metrics(state, still_open=count_if("is_open"))
        if metrics["still_open"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = metrics["still_open"]
        ancestor_state = state.toDF(
            "ancestor", "next_ancestor", "next_depth", "next_is_open"
        )
        unresolved = state.filter("is_open")
        hot_keys = find_hot_keys(unresolved, "ancestor")
        updated = key_join(
            unresolved, ancestor_state, "ancestor", "inner", hot_keys
        ).select(
            "node", "next_ancestor", col("depth") + col("next_depth"), "next_is_open"
        )
        state = state.filter("NOT is_open").union(updated)

    is_resolved = ~col("is_open")
    return state.select(
        "node",
        when(is_resolved, col("ancestor")).alias("root"),
        when(is_resolved, col("depth")).cast("int").alias("depth"),
    )
