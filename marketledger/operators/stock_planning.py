"""Planning from stock and sales: days of cover, replenishment, unexplained changes and lost sales.

Stock uses UTC dates and sales use local dates. They are compared without time zone conversion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketledger.functions.dates import week_start
from marketledger.functions.numbers import floor_div, or_zero, total
from marketledger.functions.scopes import AWD_POOL, AWD_SUPPLIED_POOL
from marketledger.operators.history import current_asin_sales
from marketledger.operators.stock import (
    POOL_KEY,
    STOCK_KEY,
    daily_stock_window,
    get_latest_daily_entries,
)
from marketledger.session import materialize
from marketledger.sources.inputs import Selection, collect_snapshot_dates
from marketledger.sources.marketplaces import Marketplaces

# Both the lookback period for the sales rate and the planning horizon for demand.
PLANNING_DAYS = 28
LOW_COVER_DAYS = 14


def pool_sales(asin_sales: DataFrame, marketplaces: Marketplaces) -> DataFrame:
    """Map current product sales to their supplying pool, dropping scopes without one."""
    sales_with_pool = asin_sales.withColumn("inv_pool", marketplaces.supplying_pool())
    return sales_with_pool.dropna(subset=["inv_pool"]).select(
        *STOCK_KEY, "snapshot_date", "units_sold"
    )


def get_recent_pool_sales(
    asin_daily: DataFrame, stock_history: DataFrame, marketplaces: Marketplaces
) -> DataFrame:
    """Return :func:`pool_sales` for the four weeks before each pool's latest snapshot.

    The dates required by any pool are pushed down to the scan, and each pool is filtered to its
    own date range before versions are resolved.
    """
    lookback_dates = F.sequence(
        F.date_sub("as_of", PLANNING_DAYS), F.date_sub("as_of", 1)
    )
    pools = materialize(
        stock_history.groupBy(*POOL_KEY).agg(F.max("snapshot_date").alias("as_of"))
    )
    days = collect_snapshot_dates(
        pools.select(F.explode(lookback_dates).alias("snapshot_date"))
    )
    sales_with_pool = asin_daily.withColumn("inv_pool", marketplaces.supplying_pool())
    is_recent = F.datediff("as_of", "snapshot_date").between(1, PLANNING_DAYS)
    recent_sales = (
        Selection(days=days)
        .apply(sales_with_pool)
        .join(pools, POOL_KEY)
        .filter(is_recent)
    )
    return pool_sales(
        current_asin_sales(recent_sales.select(*asin_daily.columns)), marketplaces
    )


def days_of_cover(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each product's days of cover at the sales rate of the preceding four weeks."""
    qty_available = F.col("qty_available")
    units_sold = F.col("units_28d")
    stock_state = (
        F.when(qty_available <= 0, "out_of_stock")
        .when(units_sold <= 0, "no_sales")
        .when(qty_available * PLANNING_DAYS < units_sold * LOW_COVER_DAYS, "low")
        .otherwise("covered")
    )
    return _with_recent_units(_exclude_awd_pool(stock), sales).select(
        *STOCK_KEY,
        "snapshot_date",
        qty_available,
        units_sold,
        F.when(units_sold > 0, qty_available * PLANNING_DAYS / units_sold).alias(
            "cover_days"
        ),
        stock_state.alias("stock_state"),
    )


def compute_replenishment(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each pool's shortfall against four weeks of sales, and how much AWD stock can cover."""
    pool = F.col("inv_pool")
    shortfall = F.col("shortfall")
    product_window = Window.partitionBy("seller_id", "asin")
    awd_qty = F.max(F.when(pool == AWD_POOL, F.col("qty_available"))).over(
        product_window
    )
    transferable_qty = F.when(
        pool == AWD_SUPPLIED_POOL, F.greatest("in_bulk", F.lit(0))
    ).otherwise(0)
    non_awd_stock = _exclude_awd_pool(stock.withColumn("in_bulk", awd_qty))
    return (
        _with_recent_units(non_awd_stock, sales)
        .withColumn("shortfall", F.col("units_28d") - F.col("qty_position"))
        .filter(shortfall > 0)
        .withColumn("awd_transfer", F.least(shortfall, transferable_qty))
        .select(*STOCK_KEY, "qty_position", "units_28d", "shortfall", "awd_transfer")
        .withColumn("to_purchase", shortfall - F.col("awd_transfer"))
    )


def build_stock_timeline(stock_history: DataFrame, sales: DataFrame) -> DataFrame:
    """Build one row per product, pool and day that has a stock observation, sales, or both.

    Measures from the missing side are null. The union into a single time series lets window
    functions replace as-of and range joins.
    """
    daily_key = [*STOCK_KEY, "snapshot_date"]
    measures = ["qty_available", "qty_inbound", "units_sold"]
    return (
        get_latest_daily_entries(stock_history)
        .select(*daily_key, "qty_available", "qty_inbound")
        .unionByName(sales, allowMissingColumns=True)
        .groupBy(*daily_key)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )


def get_sales_with_last_stock(timeline: DataFrame) -> DataFrame:
    """Return daily sales with the latest stock observed as of each day, with no lookback limit."""
    observed_on = F.when(F.isnotnull("qty_available"), F.col("snapshot_date"))
    return timeline.select(
        *STOCK_KEY,
        "snapshot_date",
        "units_sold",
        F.max(observed_on).over(daily_stock_window()).alias("stock_date"),
        *[
            F.last(name, ignorenulls=True).over(daily_stock_window()).alias(name)
            for name in ("qty_available", "qty_inbound")
        ],
    ).dropna(subset=["units_sold"])


def compute_stock_flows(timeline: DataFrame) -> DataFrame:
    """Reconcile the stock change between consecutive observations with the units sold in between.

    ``net_receipts`` is the implied quantity received; a negative value is an unexplained loss.
    """
    earlier_days_window = daily_stock_window().rowsBetween(
        Window.unboundedPreceding, -1
    )

    def diff_from_previous(name: str) -> Column:
        return F.col(name) - F.lag(name).over(daily_stock_window())

    return (
        _exclude_awd_pool(timeline)
        .withColumn(
            "sold_before", or_zero(F.sum("units_sold").over(earlier_days_window))
        )
        .dropna(subset=["qty_available"])
        .select(
            *STOCK_KEY,
            "snapshot_date",
            F.lag("snapshot_date").over(daily_stock_window()).alias("previous_date"),
            diff_from_previous("qty_available").alias("stock_change"),
            diff_from_previous("sold_before").alias("units_sold"),
        )
        .dropna(subset=["previous_date"])
        .withColumn("net_receipts", F.col("stock_change") + F.col("units_sold"))
    )


def estimate_lost_sales(timeline: DataFrame) -> DataFrame:
    """Estimate each product's units lost to stockouts from its sales rate on in-stock days."""
    in_stock = F.col("qty_available") > 0
    expected_units = floor_div(
        F.col("units_in_stock") * F.col("days_out"), F.col("days_in_stock")
    )
    return (
        _exclude_awd_pool(timeline)
        .groupBy(*STOCK_KEY)
        .agg(
            F.count_if(in_stock).alias("days_in_stock"),
            F.count_if(~in_stock).alias("days_out"),
            total("units_sold", in_stock).alias("units_in_stock"),
            total("units_sold", ~in_stock).alias("units_while_out"),
        )
        .filter("days_in_stock > 0 AND days_out > 0")
        .select(
            *STOCK_KEY,
            "days_in_stock",
            "days_out",
            F.expr("units_in_stock / days_in_stock").alias("daily_rate"),
            "units_while_out",
            F.greatest(expected_units - F.col("units_while_out"), F.lit(0)).alias(
                "lost_units"
            ),
        )
    )


def compute_weekly_turnover(timeline: DataFrame) -> DataFrame:
    """Compute stock, sales, turnover and sell-through per product, pool and week.

    Stock on unobserved days is unknown, not zero. A rate is null unless its denominator is positive.
    """
    stock = F.col("qty_available")
    units_sold = F.col("units_sold")

    def sales_ratio(denominator: Column) -> Column:
        return F.when(denominator > 0, units_sold / denominator)

    observed_on = F.when(stock.isNotNull(), F.col("snapshot_date"))
    return (
        _exclude_awd_pool(timeline)
        .filter(F.col("asin") != "")
        .groupBy(*STOCK_KEY, week_start("snapshot_date").alias("week_start"))
        .agg(
            F.count(stock).alias("days_observed"),
            F.count_if(stock > 0).alias("days_in_stock"),
            F.avg(stock).alias("average_stock"),
            F.max_by(stock, observed_on).alias("closing_stock"),
            total(units_sold).alias("units_sold"),
        )
        .withColumn("turnover", sales_ratio(F.col("average_stock")))
        .withColumn("sell_through", sales_ratio(units_sold + F.col("closing_stock")))
    )


def _with_recent_units(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``units_28d``. A product has at most one sales row per day and marketplace."""
    days_since_sale = F.datediff("snapshot_date", "sold_on")
    return (
        stock.join(
            sales.withColumnRenamed("snapshot_date", "sold_on"), STOCK_KEY, "left"
        )
        .groupBy(*stock.columns)
        .agg(
            total("units_sold", days_since_sale.between(1, PLANNING_DAYS)).alias(
                "units_28d"
            )
        )
    )


def _exclude_awd_pool(df: DataFrame) -> DataFrame:
    return df.filter(F.col("inv_pool") != AWD_POOL)
