"""Families of ASINs that are linked through shared seller SKUs, for example after a relisting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.functions.numbers import total
from marketledger.operators.graphs import connected_components
from marketledger.operators.skew import lookup
from marketledger.session import checkpoint

_SKU_KEY = ["seller_id", "seller_sku"]


def build_asin_families(lines: DataFrame) -> DataFrame:
    """Return each ASIN with its family's id (the minimum ASIN), ASIN count and SKU count.

    Edges link each ASIN of a SKU to that SKU's minimum ASIN (``anchor``), rather than pairwise.
    """
    listings = checkpoint(
        lines.filter(F.col("asin") != "").select(*_SKU_KEY, "asin").distinct()
    )
    with_sku = listings.filter(F.col("seller_sku") != "")
    anchors = with_sku.groupBy(*_SKU_KEY).agg(F.min("asin").alias("anchor"))
    edges = lookup(with_sku, anchors, _SKU_KEY).select("asin", "anchor")

    anchored_skus = anchors.selectExpr("anchor AS asin", "1 AS skus")
    members = checkpoint(
        listings.selectExpr("asin", "0 AS skus")
        .unionByName(anchored_skus)
        .groupBy("asin")
        .agg(F.sum("skus").alias("skus"))
        .join(connected_components(edges).toDF("asin", "component"), "asin", "left")
        .withColumn("component", F.coalesce("component", "asin"))
    )
    families = members.groupBy("component").agg(
        F.min("asin").alias("family_id"),
        F.count("*").alias("family_asins"),
        total("skus").alias("family_skus"),
    )
    return lookup(members, families, ["component"]).drop("component", "skus")
