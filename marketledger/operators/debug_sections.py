"""Build the debug sections of a sales run's response, which summarise the raw API data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.functions.numbers import or_zero
from marketledger.functions.orders import status_label
from marketledger.operators.sales_runs import SalesRuns
from marketledger.operators.skew import lookup
from marketledger.sources.responses import get_country_pages


def is_debug_requested() -> Column:
    """Return whether the response for a run or call should include the debug sections."""
    return F.col("debug_items") | ~F.col("compact_reply")


def build_debug_sections(sales: SalesRuns, api_responses: DataFrame) -> DataFrame:
    """Count listed orders by status and marketplace for each run that requests debug output.

    Runs with ``debug_items`` also get summaries of the last order listing page, each country's
    first page, and the first item page of the first order.
    """
    by_status = _count_occurrences_by(
        sales, status_label("order_status"), "order_status"
    )
    by_marketplace = _count_occurrences_by(
        sales, F.col("marketplace_id"), "marketplace_id"
    )
    country_summary = F.struct(
        F.col("request_key").alias("country"), *_page_summary_columns()
    )
    sections = [
        by_status.toDF("run_id", "parsed_status_breakdown", "parsed_orders_len"),
        by_marketplace.selectExpr("run_id", "counts AS by_marketplace_id"),
        sales.order_pages.groupBy("run_id").agg(
            F.max_by(F.struct(*_page_summary_columns()), "page_no").alias("list_orders")
        ),
        get_country_pages(api_responses)
        .groupBy("run_id")
        .agg(
            F.sort_array(F.collect_list(country_summary)).alias(
                "list_orders_by_country"
            )
        ),
        _get_item_samples(sales),
    ]
    runs = sales.runs.filter(is_debug_requested())
    joined = reduce(
        lambda left, right: left.join(right, "run_id", "left"), sections, runs
    )
    # Arrow cannot convert a null struct with non-nullable fields.
    nullable_schema = joined.schema.toNullable()
    return joined.select(
        "run_id",
        or_zero("parsed_orders_len").alias("parsed_orders_len"),
        *[
            F.coalesce(name, F.array()).alias(name)
            for name in ("parsed_status_breakdown", "by_marketplace_id")
        ],
        *[
            F.when(
                F.col("debug_items"), F.col(name).cast(nullable_schema[name].dataType)
            ).alias(name)
            for name in ("list_orders", "list_orders_by_country", "order_items_sample")
        ],
    )


def _count_occurrences_by(sales: SalesRuns, group_col: Column, alias: str) -> DataFrame:
    return (
        sales.occurrences.groupBy("run_id", group_col.alias(alias))
        .agg(F.count("*").alias("listed_orders"))
        .groupBy("run_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(alias, "listed_orders"))).alias(
                "counts"
            ),
            F.sum("listed_orders").alias("total"),
        )
    )


def _page_summary_columns() -> list[Column]:
    return [
        or_zero("http_status").alias("status_code"),
        F.col("request_id"),
        F.col("record_count").cast("bigint").alias("orders_in_batch"),
        F.col("has_next_token"),
        F.col("payload_keys"),
    ]


def _get_item_samples(sales: SalesRuns) -> DataFrame:
    first_orders = sales.occurrences.groupBy("run_id").agg(
        F.min_by("amazon_order_id", "seq").alias("request_key")
    )
    page_summary = F.struct(
        or_zero("http_status").alias("status"),
        F.col("record_count").cast("bigint").alias("items_len"),
        "payload_keys",
    )
    return (
        lookup(sales.item_pages, first_orders, ["run_id", "request_key"], "left_semi")
        .groupBy("run_id")
        .agg(F.min_by(page_summary, "page_no").alias("order_items_sample"))
    )
