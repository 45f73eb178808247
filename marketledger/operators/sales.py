"""Sales aggregations by product and by country, for orders from any source.

Input orders carry occurrence counts per state: ``times_valid``, ``times_canceled`` and
``times_non_amazon``. ``batch_cols`` are the grouping columns that identify one *batch*,
such as a run, or a seller's day in one scope.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.functions.numbers import total
from marketledger.functions.scopes import (
    ALL,
    TOTAL_COUNTRY,
    TOTAL_SCOPE,
    UNKNOWN_COUNTRY,
)
from marketledger.sources.marketplaces import Marketplaces


def asin_sales(order_lines: DataFrame, batch_cols: Sequence[str]) -> DataFrame:
    """Sum valid orders, their net units, and canceled orders per batch, marketplace and ASIN.

    ``order_lines`` are lines joined to their orders. Multiple lines for the same ASIN do not
    inflate its order counts. An ASIN seen only in non-Amazon orders gets a row of zeros.
    """
    product_key = [*batch_cols, "marketplace_id", "asin"]
    per_order = (
        order_lines.filter(F.col("asin") != "")
        .groupBy(*product_key, "amazon_order_id", "times_valid", "times_canceled")
        .agg(F.sum("units").alias("units"))
    )
    return per_order.groupBy(*product_key).agg(
        F.sum("times_valid").alias("orders_count"),
        F.sum(F.col("times_valid") * F.col("units")).alias("units_sold"),
        F.sum("times_canceled").alias("canceled_orders"),
    )


def sales_measures() -> list[Column]:
    """Return aggregate expressions for sales and exclusions, over orders with ``units``.

    Valid and canceled orders are counted once each. Units and non-Amazon orders are counted
    once per occurrence. An order can be excluded as both canceled and non-Amazon.
    """
    return [
        F.count_if(F.col("times_valid") > 0).alias("orders_count"),
        total(F.col("times_valid") * F.col("units")).alias("units_sold"),
        F.count_if(F.col("times_canceled") > 0).alias("excluded_canceled_orders"),
        total("times_non_amazon").alias("excluded_non_amazon_orders"),
    ]


def aggregate_marketplace_sales(
    orders: DataFrame, batch_cols: Sequence[str]
) -> DataFrame:
    """Compute :func:`sales_measures` per batch and marketplace."""
    return orders.groupBy(*batch_cols, "marketplace_id").agg(
        *sales_measures(), F.min("first_valid_seq").alias("first_valid_seq")
    )


def country_sales(
    per_marketplace: DataFrame, batch_cols: Sequence[str], marketplaces: Marketplaces
) -> DataFrame:
    """Roll up :func:`aggregate_marketplace_sales` to each country in the scope, plus the EU total.

    Countries without sales get zeros. Sales on other marketplaces share one UNK row, which takes
    the marketplace ID of its first valid order. The excluded counts are batch-level totals
    repeated on every row, so they must not be summed.
    """
    in_country = F.col("belongs")
    first_marketplace = F.min_by(
        "marketplace_id", F.when(in_country, F.col("first_valid_seq"))
    )
    return (
        expand_to_countries(per_marketplace, marketplaces, with_total=True)
        .groupBy(
            *batch_cols, F.col("country").alias("country_code"), "home_marketplace"
        )
        .agg(
            F.coalesce("home_marketplace", first_marketplace).alias("marketplace_id"),
            total("orders_count", in_country).alias("orders_count"),
            total("units_sold", in_country).alias("units_sold"),
            total("excluded_canceled_orders").alias("excluded_canceled_orders"),
            total("excluded_non_amazon_orders").alias("excluded_non_amazon_orders"),
        )
        .filter(F.isnotnull("marketplace_id"))
        .drop("home_marketplace")
    )


def expand_to_countries(
    per_marketplace: DataFrame, marketplaces: Marketplaces, with_total: bool = False
) -> DataFrame:
    """Explode each row into one row per ``country`` in its scope, including UNK.

    ``belongs`` flags whether the row counts toward that country, and ``home_marketplace`` is the
    country's marketplace (null for UNK). One aggregation then also yields zero-filled rows and totals.
    """

    def build_country_struct(marketplace_id: str | None, country: str) -> Column:
        return F.struct(
            F.lit(marketplace_id).cast("string").alias("marketplace_id"),
            F.lit(country).alias("country"),
        )

    has_total = F.lit(with_total) & (F.col("scope") == TOTAL_SCOPE)
    report_countries = F.concat(
        F.coalesce(marketplaces.of_scope(), F.array()),
        F.array(build_country_struct(None, UNKNOWN_COUNTRY)),
        F.array_repeat(build_country_struct(ALL, TOTAL_COUNTRY), has_total.cast("int")),
    )
    return (
        per_marketplace.withColumn("own_country", marketplaces.country())
        .select("*", F.inline(report_countries).alias("home_marketplace", "country"))
        .withColumn(
            "belongs", F.col("country").isin(F.col("own_country"), TOTAL_COUNTRY)
        )
        .drop("own_country")
    )
