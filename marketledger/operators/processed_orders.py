"""Use the processed-orders checkpoint to find unprocessed orders and changes after loading.

A checkpoint entry records that an order was processed for one seller, scope and local day, and
applies to that day only. ``orders`` are current orders with their ``snapshot_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.functions.numbers import total
from marketledger.functions.orders import is_canceled
from marketledger.functions.scopes import api_region
from marketledger.operators.order_feed import ORDER_KEY, STATE_ORDER, join_order_lines
from marketledger.operators.skew import lookup
from marketledger.sources.schemas import DAY_KEY

CHECKPOINT_KEY = [*DAY_KEY, "order_id"]

_REVENUE_TYPE = "decimal(18, 2)"


def processed_order_ids(checkpoints: DataFrame) -> DataFrame:
    """Return the distinct order ids processed for each seller, scope and day."""
    return checkpoints.select(*CHECKPOINT_KEY).distinct()


def filter_unprocessed_orders(orders: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return the orders with no checkpoint entry, adding the ``order_id`` join key."""
    with_order_id = orders.withColumn("order_id", F.col("amazon_order_id"))
    return with_order_id.join(
        processed_order_ids(checkpoints), CHECKPOINT_KEY, "left_anti"
    )


def order_asin_facts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate gross units and revenue by order and product, regardless of order status.

    The currency is null unless the lines agree on one. Revenue that overflows the fact table's
    decimal type raises an error instead of becoming null.
    """
    revenue = F.sum("amount")
    checked_revenue = F.when(
        revenue.isNotNull(),
        F.coalesce(
            revenue.try_cast(_REVENUE_TYPE), F.raise_error("item revenue is too large")
        ),
    )
    min_currency = F.min("currency")
    max_currency = F.max("currency")
    order_dimensions = orders.select(*ORDER_KEY, *DAY_KEY, "marketplace_id")
    facts = (
        join_order_lines(
            order_dimensions, lines, "asin", "quantity_ordered", "item_price.*"
        )
        .filter(F.col("asin") != "")
        .groupBy(*ORDER_KEY, "asin", *DAY_KEY, "marketplace_id")
        .agg(
            total("quantity_ordered").alias("ordered_units"),
            checked_revenue.alias("item_revenue"),
            F.when(min_currency == max_currency, min_currency).alias("currency"),
        )
    )
    return facts.select(
        F.col("amazon_order_id").alias("order_id"),
        "asin",
        *DAY_KEY,
        api_region("scope").alias("region"),
        "marketplace_id",
        "ordered_units",
        "item_revenue",
        "currency",
    )


def compute_order_backlog(orders: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Count orders, processed ids, unprocessed orders and unmatched checkpoint entries per day."""
    is_order = F.col("is_order")
    is_processed = F.col("is_mark")
    combined_keys = orders.selectExpr(
        *DAY_KEY, "amazon_order_id AS order_id", "true AS is_order"
    ).unionByName(checkpoints.selectExpr(*CHECKPOINT_KEY, "false AS is_order"))
    return (
        combined_keys.groupBy(*CHECKPOINT_KEY)
        .agg(
            F.bool_or(is_order).alias("is_order"), F.bool_or(~is_order).alias("is_mark")
        )
        .groupBy(*DAY_KEY)
        .agg(
            F.count_if(is_order).alias("orders_total"),
            F.count_if(is_processed).alias("processed_ids"),
            F.count_if(~is_processed).alias("new_orders_count"),
            F.count_if(~is_order).alias("unmatched_marks"),
        )
    )


def days_needing_rerun(feed: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Find processed days with orders updated or canceled after their latest checkpoint entry."""
    latest_checkpoints = checkpoints.groupBy(*CHECKPOINT_KEY).agg(
        F.max("processed_at").alias("processed_at")
    )
    states = feed.filter(F.col("amazon_order_id") != "").select(
        "seller_id",
        F.col("amazon_order_id").alias("order_id"),
        F.struct(*STATE_ORDER, is_canceled("order_status").alias("canceled")).alias(
            "state"
        ),
    )
    as_of_checkpoint = F.col("state.updated_at") <= F.col("processed_at")
    newly_canceled = F.col("now.canceled") & ~F.coalesce(
        "processed.canceled", F.lit(False)
    )
    changes = (
        lookup(states, latest_checkpoints, ["seller_id", "order_id"])
        .groupBy(*CHECKPOINT_KEY, "processed_at")
        .agg(
            F.max("state").alias("now"),
            F.max(F.when(as_of_checkpoint, F.col("state"))).alias("processed"),
        )
        .filter("now.updated_at > processed_at")
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("changed_orders"),
            F.count_if(newly_canceled).alias("newly_canceled_orders"),
            F.max("now.updated_at").alias("last_change_at"),
        )
    )
    processed_counts = latest_checkpoints.groupBy(*DAY_KEY).agg(
        F.count("processed_at").alias("marked_orders")
    )
    return processed_counts.join(changes, DAY_KEY)
