"""Market basket analysis: find products that are frequently bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.operators.order_feed import ORDER_KEY
from marketledger.operators.skew import lookup
from marketledger.operators.versions import get_top_n_per_key
from marketledger.session import checkpoint

_ITEM_KEY = [*ORDER_KEY, "asin"]
_PAIR_KEY = ["asin_a", "asin_b"]


def get_basket_items(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return the distinct products in each valid order."""
    lines_with_asin = order_lines.filter(F.col("asin") != "").select(*_ITEM_KEY)
    valid_orders = orders.filter("is_valid").select(*ORDER_KEY)
    return lookup(lines_with_asin, valid_orders, ORDER_KEY, "left_semi").distinct()


def find_frequent_pairs(
    items: DataFrame, min_orders: int = 3, size_threshold: int = 16
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` baskets, with exact counts.

    Enumerating all pairs is quadratic in the size of the largest basket, so candidates come
    from a prefix filter, as in set-similarity joins. Infrequent products are dropped, and each
    remaining product is pruned from up to ``min_orders - 1`` of its largest baskets. Neither
    product in a frequent pair is pruned from their smallest shared basket, so no pair is missed.
    Pruned baskets are then counted by direct lookups for the candidate pairs only.

    Only baskets larger than ``size_threshold`` are pruned and split into tiles. The threshold
    affects performance but not the result.
    """
    items = checkpoint(items)
    basket_sizes = items.groupBy(*ORDER_KEY).agg(F.count("*").alias("basket_size"))
    large_baskets = basket_sizes.filter(F.col("basket_size") > size_threshold)
    large_basket_items = lookup(items, large_baskets, ORDER_KEY)
    products = checkpoint(
        _find_frequent_products(items, large_basket_items, min_orders)
    )

    prefix_items = lookup(items, products, ["asin"]).filter(
        ~F.array_contains("withheld", F.col("amazon_order_id"))
    )
    candidates = _count_pairs(
        lookup(prefix_items, large_baskets, ORDER_KEY, "left"), size_threshold
    )
    for side in "ab":
        product_stats = products.toDF(*[f"{name}_{side}" for name in products.columns])
        candidates = lookup(candidates, product_stats, [f"asin_{side}"])

    basket_count = basket_sizes.agg(F.count("*")).scalar()
    lift_denominator = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        _add_pruned_basket_counts(candidates, large_basket_items, min_orders)
        .filter(F.col("pair_orders") >= min_orders)
        .withColumn(
            "lift",
            F.col("pair_orders").cast("double") * basket_count / lift_denominator,
        )
    )


def _find_frequent_products(
    items: DataFrame, large_basket_items: DataFrame, min_orders: int
) -> DataFrame:
    """Return frequent products with their order count and pruned basket IDs (``withheld``)."""
    largest_first = [F.desc("basket_size"), *ORDER_KEY]
    pruned_baskets = (
        get_top_n_per_key(large_basket_items, ["asin"], largest_first, min_orders - 1)
        .groupBy("asin")
        .agg(F.collect_list("amazon_order_id").alias("withheld"))
    )
    return (
        items.groupBy("asin")
        .agg(F.count("*").alias("orders"))
        .filter(F.col("orders") >= min_orders)
        .join(pruned_baskets, "asin", "left")
        .withColumn("withheld", F.coalesce("withheld", F.array()))
    )


def _count_pairs(items: DataFrame, tile_size: int) -> DataFrame:
    """Count product pairs with a self-join, salting large baskets by tile to reduce skew."""
    num_tiles = F.ceil(F.coalesce("basket_size", F.lit(1)) / tile_size)
    replicated_items = items.select(
        *ORDER_KEY,
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("tile"),
        F.col("asin").alias("asin_a"),
    )
    salted_items = items.select(
        *ORDER_KEY,
        F.pmod(F.xxhash64("asin"), num_tiles).alias("tile"),
        F.col("asin").alias("asin_b"),
    )
    return (
        replicated_items.join(salted_items, [*ORDER_KEY, "tile"])
        .filter("asin_a < asin_b")
        .groupBy(*_PAIR_KEY)
        .agg(F.count("*").alias("counted"))
    )


def _add_pruned_basket_counts(
    candidates: DataFrame, large_basket_items: DataFrame, min_orders: int
) -> DataFrame:
    """Add the pruned baskets that contain both products to each candidate pair's count."""

    def build_lookup_keys(basket_ids: Column, asin_col: str) -> Column:
        return F.transform(
            basket_ids, lambda basket_id: F.struct(basket_id, F.col(asin_col))
        )

    pruned_only_b = F.array_except("withheld_b", "withheld_a")
    lookup_keys_type = "array<struct<amazon_order_id: string, asin: string>>"
    lookup_keys = F.concat(
        build_lookup_keys(F.col("withheld_a"), "asin_b").cast(lookup_keys_type),
        build_lookup_keys(pruned_only_b, "asin_a").cast(lookup_keys_type),
    )
    viable_candidates = (
        candidates.withColumn("checks", lookup_keys)
        .filter(F.col("counted") + F.size("checks") >= min_orders)
        .select(*_PAIR_KEY, "orders_a", "orders_b", "counted", F.inline_outer("checks"))
    )
    return (
        lookup(viable_candidates, large_basket_items, _ITEM_KEY, "left")
        .groupBy(*_PAIR_KEY, "orders_a", "orders_b", "counted")
        .agg((F.col("counted") + F.count("basket_size")).alias("pair_orders"))
        .select(*_PAIR_KEY, "pair_orders", "orders_a", "orders_b")
    )
