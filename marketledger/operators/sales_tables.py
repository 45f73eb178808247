"""The four output tables of a daily sales run. Every row includes its run's lineage columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.functions.json_values import with_members
from marketledger.operators.sales import (
    asin_sales,
    country_sales,
    aggregate_marketplace_sales,
)
from marketledger.operators.sales_runs import SalesRuns
from marketledger.operators.skew import lookup
from marketledger.sources.marketplaces import Marketplaces
from marketledger.sources.schemas import LINEAGE

_ORDER_KEY = ["run_id", "amazon_order_id"]


def orders_raw(
    sales: SalesRuns, marketplaces: Marketplaces, annotate_debug_runs: bool = False
) -> DataFrame:
    """Return every order occurrence with its country, units sold and raw JSON."""
    orders = sales.with_run(get_occurrences_with_units_sold(sales))
    raw_json = F.col("raw_json_str")
    if annotate_debug_runs:
        raw_json = F.when(F.col("debug_items"), annotated_record()).otherwise(raw_json)
    return orders.select(
        *LINEAGE,
        "page_no",
        "order_pos",
        "amazon_order_id",
        "marketplace_id",
        marketplaces.country().alias("country"),
        "order_status",
        "units_sold",
        raw_json.alias("raw_json_str"),
    )


def order_items_raw(sales: SalesRuns, marketplaces: Marketplaces) -> DataFrame:
    """Return the lines of every order occurrence, valid or not, with gross quantity and raw JSON."""
    orders = sales.with_run(sales.occurrences.drop("raw_json_str"))
    # Avoid a broadcast join: a page explodes into any number of rows, so size estimates are unreliable.
    return orders.join(sales.lines.hint("merge"), _ORDER_KEY).select(
        *LINEAGE,
        "page_no",
        "order_pos",
        "item_page_no",
        "item_pos",
        "amazon_order_id",
        "asin",
        "seller_sku",
        "quantity_ordered",
        F.col("order_status").alias("item_status"),
        marketplaces.country().alias("country"),
        "marketplace_id",
        "raw_json_str",
    )


def orders_daily_agg(sales: SalesRuns, marketplaces: Marketplaces) -> DataFrame:
    """Aggregate orders and units per run and country, plus the EU total. Empty runs get zeros."""
    per_marketplace = aggregate_marketplace_sales(sales.order_totals, ["run_id"])
    all_runs = sales.runs.join(per_marketplace, "run_id", "left")
    return country_sales(all_runs, [*LINEAGE, "filter_mode"], marketplaces)


def sales_asin_daily(sales: SalesRuns, marketplaces: Marketplaces) -> DataFrame:
    """Aggregate orders, net units and canceled orders per run, marketplace and ASIN."""
    per_asin = asin_sales(lookup(sales.lines, sales.orders, _ORDER_KEY), ["run_id"])
    return sales.with_run(per_asin).select(
        *LINEAGE,
        marketplaces.country().alias("country"),
        "marketplace_id",
        "asin",
        "orders_count",
        "units_sold",
        "canceled_orders",
        # Part of the table schema, but non-Amazon orders are only counted per run.
        F.lit(None).cast("bigint").alias("excluded_non_amazon_orders"),
    )


def get_occurrences_with_units_sold(sales: SalesRuns) -> DataFrame:
    """Return order occurrences with ``units_sold``: the sum of line units if valid, otherwise 0."""
    units_sold = F.when(F.col("is_valid"), F.col("units")).otherwise(0)
    return sales.with_item_totals(sales.occurrences, repeated=True).withColumn(
        "units_sold", units_sold
    )


def annotated_record() -> Column:
    """Return an order occurrence's raw JSON with debug fields for units sold and validity."""
    debug_fields = {
        "_debug_units_sold": F.col("units_sold"),
        "_debug_valid": F.col("is_valid"),
    }
    return with_members("raw_json_str", debug_fields)


def build_tables(
    sales: SalesRuns, marketplaces: Marketplaces, annotate_debug_runs: bool = False
) -> dict[str, DataFrame]:
    """Build all four tables, keyed by table name."""
    return {
        "orders_raw": orders_raw(sales, marketplaces, annotate_debug_runs),
        "order_items_raw": order_items_raw(sales, marketplaces),
        "orders_daily_agg": orders_daily_agg(sales, marketplaces),
        "sales_asin_daily": sales_asin_daily(sales, marketplaces),
    }
