"""Reports on current sales across sellers: weekly rollups, rankings and anomaly detection.

The inputs are the current rows selected by :mod:`marketledger.operators.history`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketledger.functions.dates import week_start
from marketledger.functions.scopes import ALL
from marketledger.operators.skew import lookup, with_exclusive_running_totals
from marketledger.operators.versions import get_top_n_per_key
from marketledger.session import checkpoint
from marketledger.sources.schemas import DAY_KEY

# A product qualifies for a class if the cumulative share of higher-ranked products is below this.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95

# Scales a median absolute deviation to the standard deviation of normally distributed values.
MAD_TO_SIGMA = 1.4826


def build_weekly_rollup(country_sales: DataFrame) -> DataFrame:
    """Aggregate weekly sales by country, by scope and overall, with week-over-week growth."""
    grouping_sets = [
        ["week_start", "scope", "country"],
        ["week_start", "scope"],
        ["week_start"],
    ]
    active_seller = F.when(F.col("orders_count") > 0, F.col("seller_id"))
    weekly_sales = (
        country_sales.withColumns(
            {
                "week_start": week_start("snapshot_date"),
                "country": F.col("country_code"),
            }
        )
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.sum("orders_count").alias("orders_count"),
            F.sum("units_sold").alias("units_sold"),
            F.count_distinct(active_seller).alias("active_sellers"),
        )
        .fillna(ALL, ["scope", "country"])
    )
    week_window = Window.partitionBy("scope", "country").orderBy(
        F.unix_date("week_start")
    )
    previous_units = F.sum("units_sold").over(week_window.rangeBetween(-7, -7))
    return weekly_sales.withColumn("previous_units", previous_units).withColumn(
        "units_growth",
        F.expr("try_divide(units_sold - previous_units, previous_units)"),
    )


def rank_top_asins(asin_sales: DataFrame, limit: int = 10) -> DataFrame:
    """Rank the best-selling products per week and country, with their share of units sold."""
    group_cols = ["week_start", "scope", "country"]
    active_seller = F.when(F.col("units_sold") > 0, F.col("seller_id"))
    products = checkpoint(
        asin_sales.withColumn("week_start", week_start("snapshot_date"))
        .groupBy(*group_cols, "asin")
        .agg(
            F.sum("units_sold").alias("units_sold"),
            F.sum("orders_count").alias("orders_count"),
            F.count_distinct(active_seller).alias("sellers"),
        )
        .filter("units_sold > 0")
    )
    totals = products.groupBy(*group_cols).agg(F.sum("units_sold").alias("chart_units"))
    top_asins = get_top_n_per_key(
        products, group_cols, [F.desc("units_sold"), "asin"], limit, "sales_rank"
    )
    return top_asins.join(totals, group_cols).selectExpr(
        *group_cols,
        "sales_rank",
        "asin",
        "units_sold",
        "orders_count",
        "sellers",
        "units_sold / chart_units AS units_share",
    )


def assign_abc_classes(asin_sales: DataFrame) -> DataFrame:
    """Rank each scope's products by units sold and assign ABC classes by cumulative share.

    There are only a few scopes, so a window per scope would sort a whole catalogue in one task.
    Products are range-partitioned instead, and each partition is offset by the preceding totals.
    """
    rank_order = [F.desc("units_sold"), "asin"]
    products = checkpoint(
        asin_sales.groupBy("scope", "asin")
        .agg(F.sum("units_sold").alias("units_sold"))
        .filter("units_sold > 0")
        .repartitionByRange("scope", *rank_order)
        .withColumn("block", F.spark_partition_id())
    )
    measures = {"products_before": F.lit(1), "units_before": F.col("units_sold")}
    totals = products.groupBy("scope").agg(F.sum("units_sold").alias("scope_units"))
    scope_units = F.col("scope_units")
    scaled_units_before = F.col("units_before") * 100
    abc_class = (
        F.when(scaled_units_before < scope_units * CLASS_A_PERCENT, "A")
        .when(scaled_units_before < scope_units * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    ranked = with_exclusive_running_totals(
        products, ["scope"], "block", rank_order, measures
    )
    return lookup(ranked, totals, ["scope"]).select(
        "scope",
        "asin",
        "units_sold",
        (F.col("products_before") + 1).alias("sales_rank"),
        F.expr("(units_before + units_sold) / scope_units").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def detect_anomalous_days(
    country_sales: DataFrame, min_days: int = 14, threshold: float = 3.5
) -> DataFrame:
    """Return the days whose units sold have an absolute robust z-score above ``threshold``.

    Medians are exact, per seller and scope. Their input is bounded to one row per day.
    """
    seller_window = Window.partitionBy("seller_id", "scope")
    deviation = F.col("units_sold") - F.col("median_units")
    return (
        country_sales.groupBy(*DAY_KEY)
        .agg(F.sum("units_sold").alias("units_sold"))
        .withColumn("days", F.count("*").over(seller_window))
        .withColumn("median_units", F.median("units_sold").over(seller_window))
        .filter(F.col("days") >= min_days)
        .withColumn("mad", F.median(F.abs(deviation)).over(seller_window))
        .withColumn("score", deviation / (MAD_TO_SIGMA * F.greatest("mad", F.lit(1.0))))
        .filter(F.abs("score") > threshold)
        .drop("days")
    )
