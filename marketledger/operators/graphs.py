"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.operators.skew import lookup
from marketledger.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Assign a connected component ``label`` to each node in a two-column edge list.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is labelled with
    a nearby node that has a low hash, and nodes with the same label are merged. Each iteration
    shrinks the graph by a constant factor, so even a long chain needs only a logarithmic number
    of iterations. Nodes that have only self-loops are excluded.
    """
    edges = _normalize_edges(edge_list)
    label_maps = []
    while not edges.isEmpty():
        label_map = _choose_labels(edges, seed=len(label_maps))
        label_maps.append(label_map)
        for endpoint in ("low", "high"):
            edges = lookup(
                edges, label_map.toDF(endpoint, f"new_{endpoint}"), [endpoint]
            )
        edges = _normalize_edges(edges.select("new_low", "new_high"))

    # Compose the mappings in reverse so each join is bounded by the graph size at that iteration.
    labels = label_maps.pop() if label_maps else edges.toDF("node", "label")
    for label_map in reversed(label_maps):
        labels = lookup(
            label_map, labels.toDF("label", "final"), ["label"], "left"
        ).select("node", F.coalesce("final", "label").alias("label"))
    return labels


def _normalize_edges(edge_list: DataFrame) -> DataFrame:
    endpoints = edge_list.columns
    edges = edge_list.select(
        F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high")
    )
    return materialize(edges.filter("low < high").distinct())


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Follow the min-hash neighbour for two hops and use the lower-hash hop as the node's label.

    The second hop contracts a star of any size in one iteration. The node with the lowest hash
    is always merged with its neighbours, so every iteration makes progress.
    """

    def hash_sort_key(name: str) -> Column:
        return F.struct(
            F.xxhash64(name, F.lit(seed)).alias("rank"), F.col(name).alias("node")
        )

    hops = (
        edges.selectExpr("stack(2, low, high, high, low) AS (node, other)")
        .groupBy("node")
        .agg(F.min(hash_sort_key("other")).node.alias("near"))
    )
    label = F.least(hash_sort_key("near"), hash_sort_key("far")).node.alias("label")
    return materialize(
        lookup(hops, hops.toDF("near", "far"), ["near"]).select("node", label)
    )
