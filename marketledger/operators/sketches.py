"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.functions.dates import seconds_between
from marketledger.functions.orders import is_canceled

# 2^14 HyperLogLog registers give a standard error of 0.8%, in at most 16 KiB.
_REGISTER_BITS = 14

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 10_000

# With this many counters, the count error for a frequent item is at most 0.04% of all rows.
_TRACKED_ITEMS = 8_000


def daily_asin_sketches(asin_sales: DataFrame) -> DataFrame:
    """Compute units sold and a HyperLogLog sketch of sold ASINs per scope, country and day."""
    return (
        asin_sales.filter("units_sold > 0")
        .groupBy("scope", "country", "snapshot_date")
        .agg(
            F.sum("units_sold").alias("units_sold"),
            F.hll_sketch_agg("asin", _REGISTER_BITS).alias("asin_sketch"),
        )
    )


def estimate_active_asins(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct ASIN counts using only the daily sketches."""
    is_same_day = F.col("days_later") == 0
    week_expr = "posexplode(sequence(snapshot_date, date_add(snapshot_date, 6))) AS (days_later, day)"
    return (
        sketches.selectExpr("*", week_expr)
        .groupBy("scope", "country", F.col("day").alias("snapshot_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("units_sold"))).alias("units_sold"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("asin_sketch"))).alias(
                "asins_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("asin_sketch")).alias("asins_7d"),
        )
        .dropna(subset=["units_sold"])
    )


def estimate_change_delay_quantiles(change_feed: DataFrame) -> DataFrame:
    """Estimate quantiles of the delay in seconds from order creation to receipt of each change."""
    delay = seconds_between("created_at", "received_at")
    quantiles = F.percentile_approx("delay", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        change_feed.filter(F.col("amazon_order_id") != "")
        .withColumn("delay", delay)
        .groupBy("scope", is_canceled("order_status").alias("is_canceled"))
        .agg(
            F.count("*").alias("row_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ],
            F.max("delay").alias("max_delay"),
        )
    )


def find_heavy_hitter_asins(
    order_lines: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Find the ASINs whose estimated share of order lines is at least ``min_share``, in one pass.

    The default is midway between 0.4% and 0.5%, further from both than the sketch's error bound.
    """
    top_k = int(2 / min_share)
    frequent_asins = F.expr(f"approx_top_k(asin, {top_k}, {_TRACKED_ITEMS})")
    return (
        order_lines.filter(F.col("asin") != "")
        .agg(frequent_asins.alias("frequent"), F.count("*").alias("total_lines"))
        .selectExpr("inline(frequent) AS (asin, estimated_lines)", "total_lines")
        .filter(F.col("estimated_lines") >= F.col("total_lines") * min_share)
    )
