"""Compute subtree sums over a tree of any depth and width, using depth bands.

Exploding each node to all its ancestors produces a row count quadratic in the depth, and
propagating totals level by level takes one job per level. Instead, levels are grouped into *bands*
of fixed height, with *band roots* at depths divisible by that height. A node contributes only to
ancestors within its band. The band roots form their own tree, shallower by a factor of the height,
which is rolled up recursively so that each band root's total covers its entire subtree.

Each node therefore produces at most ``height`` rows, and the number of passes is logarithmic in the
depth. Sums are partially aggregated before the shuffle, so a node can have any number of children.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.session import materialize


def compute_subtree_sums(
    nodes: DataFrame, paths: DataFrame, value_cols: Sequence[str], height: int = 8
) -> DataFrame:
    """Return ``node`` and the sum of each of ``value_cols`` over the node and its descendants.

    ``paths`` has ``path``, ``depth`` and ``node`` for every step in a set of paths from the root
    (depth 0). ``nodes`` has one row per node with the same columns plus ``value_cols``. Its
    ``path`` can be any path through that node.
    """
    if height < 2:
        raise ValueError("a band must be at least two levels high")
    max_depth = nodes.agg(F.max("depth")).first()[0] or 0
    return _roll_up(
        nodes.select("path", "depth", "node", *value_cols), paths, max_depth, height
    )


def _roll_up(
    nodes: DataFrame, paths: DataFrame, max_depth: int, height: int
) -> DataFrame:
    value_cols = nodes.columns[3:]
    if not max_depth:
        return nodes.select("node", *value_cols)
    sum_exprs = [F.sum(name).alias(name) for name in value_cols]
    is_band_root = F.col("depth") % height == 0
    band = _band(F.col("depth"), height)
    with_ancestors = materialize(_with_band_ancestors(nodes, paths, height))

    band_root = F.when(is_band_root, F.col("node")).otherwise(F.get("ancestors", 0))
    band_totals = (
        with_ancestors.groupBy(band.alias("depth"), band_root.alias("node"))
        .agg(F.min("path").alias("path"), *sum_exprs)
        .select(*nodes.columns)
    )
    root_paths = paths.filter(is_band_root).withColumn("depth", band)
    root_totals = _roll_up(band_totals, root_paths, max_depth // height, height)

    roots = (
        with_ancestors.filter(is_band_root)
        .select("node", "ancestors")
        .join(root_totals, "node")
    )
    non_roots = with_ancestors.filter(~is_band_root).select(*roots.columns)
    targets = F.array_append(F.slice("ancestors", 2, height), F.col("node"))
    contributions = roots.union(non_roots).select(
        F.explode(targets).alias("node"), *value_cols
    )
    return contributions.groupBy("node").agg(*sum_exprs)


def _with_band_ancestors(nodes: DataFrame, paths: DataFrame, height: int) -> DataFrame:
    """Add ``ancestors``: the nodes from the nearest ancestor band root down to the parent."""
    ordered_nodes = F.sort_array(F.collect_list(F.struct("depth", "node"))).node
    lineages = paths.groupBy("path", _band(F.col("depth"), height).alias("band")).agg(
        ordered_nodes.alias("lineage")
    )
    ancestors = F.slice(
        "lineage", 1, (F.col("depth") - F.col("band") * height).cast("int")
    )
    return (
        nodes.withColumn("band", _band(F.col("depth") - 1, height))
        .join(lineages, ["path", "band"], "left")
        .select(*nodes.columns, F.coalesce(ancestors, F.array()).alias("ancestors"))
    )


def _band(depth: Column, height: int) -> Column:
    return F.floor(depth / height)
