"""Sales aggregations computed directly from typed orders and lines, for all days at once.

``orders`` is always the output of :func:`marketledger.operators.order_feed.current_orders`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.functions.dates import week_start
from marketledger.functions.numbers import or_zero, total
from marketledger.functions.orders import net_units
from marketledger.operators.order_feed import (
    ORDER_KEY,
    join_order_lines,
    with_local_day,
)
from marketledger.operators.sales import (
    asin_sales,
    country_sales,
    aggregate_marketplace_sales,
)
from marketledger.sources.marketplaces import Marketplaces
from marketledger.sources.schemas import DAY_KEY


def aggregate_daily_asin_sales(
    orders: DataFrame,
    lines: DataFrame,
    marketplaces: Marketplaces,
    bucketed: bool = False,
) -> DataFrame:
    """Aggregate product sales by seller, scope and local creation date."""
    dated_orders = with_local_day(_with_occurrence_counts(orders), marketplaces).select(
        *ORDER_KEY, *DAY_KEY, "marketplace_id", "times_valid", "times_canceled"
    )
    return asin_sales(
        join_order_lines(dated_orders, lines, "asin", "units", bucketed=bucketed),
        DAY_KEY,
    ).select(
        *DAY_KEY,
        "marketplace_id",
        "asin",
        marketplaces.country().alias("country"),
        "orders_count",
        "units_sold",
        "canceled_orders",
    )


def aggregate_daily_country_sales(
    orders: DataFrame, lines: DataFrame, marketplaces: Marketplaces
) -> DataFrame:
    """Aggregate country sales by seller, scope and local date, for both creation and last update."""
    line_units = net_units("quantity_ordered", "quantity_cancelled").alias("units")
    distinct_lines = lines.select(*ORDER_KEY, "order_item_id", line_units).distinct()
    order_units = distinct_lines.groupBy(*ORDER_KEY).agg(F.sum("units").alias("units"))
    orders_by_mode = (
        _with_occurrence_counts(orders)
        .join(order_units, ORDER_KEY, "left")
        .selectExpr(
            "*",
            "stack(2, 'Created', created_at, 'LastUpdated', updated_at) AS (filter_mode, dated_by)",
        )
    )
    group_cols = ["filter_mode", *DAY_KEY]
    dated_orders = with_local_day(orders_by_mode, marketplaces, "dated_by")
    return country_sales(
        aggregate_marketplace_sales(dated_orders, group_cols), group_cols, marketplaces
    )


def aggregate_weekly_revenue(
    orders: DataFrame, lines: DataFrame, marketplaces: Marketplaces
) -> DataFrame:
    """Aggregate item revenue and average order value of valid sales by week, country and currency.

    Amounts are neither currency-converted nor adjusted for cancelled quantities.
    """
    valid_orders = with_local_day(orders.filter("is_valid"), marketplaces).select(
        *ORDER_KEY,
        week_start("snapshot_date").alias("week_start"),
        "scope",
        marketplaces.country().alias("country"),
    )
    currency = F.coalesce("currency", F.lit("UNKNOWN")).alias("currency")
    return (
        join_order_lines(
            valid_orders,
            lines,
            "quantity_ordered",
            "item_price.amount",
            "item_price.currency",
        )
        .groupBy("week_start", "scope", "country", currency)
        .agg(
            F.count_distinct(*ORDER_KEY).alias("orders_count"),
            total("quantity_ordered").alias("ordered_units"),
            total("amount").cast("decimal(28, 2)").alias("item_revenue"),
            F.count_if(F.isnull("amount")).alias("unpriced_lines"),
        )
        .withColumn(
            "average_order_value", F.expr("double(item_revenue) / orders_count")
        )
    )


def compute_cancellation_rates(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each product's order cancellation rate and units lost to order or line cancellations."""
    units_ordered = F.greatest(or_zero("quantity_ordered"), F.lit(0))
    units_cancelled = F.greatest(or_zero("quantity_cancelled"), F.lit(0))
    units_lost = F.when(F.col("is_canceled"), units_ordered).otherwise(
        F.least(units_ordered, units_cancelled)
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("units_ordered", "units_lost")]
    order_statuses = orders.select(*ORDER_KEY, "seller_id", "is_canceled")
    return (
        join_order_lines(
            order_statuses, lines, "asin", "quantity_ordered", "quantity_cancelled"
        )
        .filter(F.col("asin") != "")
        .withColumns({"units_ordered": units_ordered, "units_lost": units_lost})
        .groupBy(*ORDER_KEY, "asin", "seller_id", "is_canceled")
        .agg(*sum_exprs)
        .groupBy("asin")
        .agg(
            F.count("*").alias("orders_total"),
            F.count_if("is_canceled").alias("canceled_orders"),
            (F.count_if("is_canceled") / F.count("*")).alias("cancel_rate"),
            F.count_distinct("seller_id").alias("sellers"),
            *sum_exprs,
        )
    )


def _with_occurrence_counts(orders: DataFrame) -> DataFrame:
    """Add the ``times_*`` counts and ``first_valid_seq``. Each current order occurs exactly once."""
    count_exprs = {
        f"times_{state}": F.col(f"is_{state}").cast("bigint")
        for state in ("valid", "canceled", "non_amazon")
    }
    first_valid_seq = F.when(F.col("is_valid"), F.col("seq"))
    return orders.withColumns({**count_exprs, "first_valid_seq": first_valid_seq})
