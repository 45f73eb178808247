"""Paginated requests: fetch counts under page and order caps, and pagination error detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.functions.numbers import floor_div
from marketledger.functions.orders import has_order_key
from marketledger.operators.sales_runs import SalesRuns
from marketledger.operators.skew import lookup, with_exclusive_running_totals
from marketledger.session import checkpoint
from marketledger.sources.responses import decode, drop_copies, next_token
from marketledger.sources.schemas import RESPONSE_KEY

# Default caps for runs that do not specify their own.
DEFAULT_MAX_PAGES = 50
DEFAULT_MAX_ORDERS = 5000

PAGINATION_KEY = ["run_id", "endpoint", "request_key"]

_PAGES_PER_BLOCK = 4096


def exceeds_caps() -> Column:
    """Return a predicate on run totals that is true if a run exceeded its page or order cap."""
    return (
        F.col("usable_pages") > F.coalesce("max_pages", F.lit(DEFAULT_MAX_PAGES))
    ) | (
        F.col("parsed_orders_len") > F.coalesce("max_orders", F.lit(DEFAULT_MAX_ORDERS))
    )


def compute_capped_fetch_counts(sales: SalesRuns) -> DataFrame:
    """Count each run's pages and orders within its caps. Raw totals cover the whole last page."""
    last_order_id = F.get("order_ids", F.col("orders_kept") - 1)
    page_with_orders = F.when(F.col("orders_kept") > 0, F.col("page_no"))
    counts = (
        _get_pages_within_caps(sales)
        .filter("usable")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("pages_fetched"),
            F.sum("orders_kept").alias("orders_fetched"),
            F.max_by(last_order_id, page_with_orders).alias("last_order_id"),
            F.sum("record_count").alias("orders_raw_total"),
            F.sum("canceled_count").alias("orders_canceled_total"),
        )
    )
    return sales.runs.select("run_id").join(counts, "run_id", "left").fillna(0)


def find_pagination_errors(api_responses: DataFrame) -> DataFrame:
    """Find requests with missing or unusable pages, pages after the final page, or no final page.

    Per-country requests are excluded because they fetch only the first page by design.
    """
    paginated = decode(api_responses.filter(F.col("endpoint") != "orders_by_country"))
    pages = checkpoint(
        drop_copies(
            paginated.select(
                *RESPONSE_KEY, "usable", (next_token() != "").alias("continues")
            )
        )
    )
    page_no = F.col("page_no")
    request_stats = pages.groupBy(*PAGINATION_KEY).agg(
        F.count("*").alias("pages"),
        (F.max(page_no) - F.count("*")).alias("missing_pages"),
        F.count_if(~F.col("usable")).alias("unusable_pages"),
        F.max_by("continues", page_no).alias("open_ended"),
        F.min(F.when(F.col("usable") & ~F.col("continues"), page_no)).alias("end_page"),
        F.max(page_no).alias("last_page"),
    )
    requests_with_errors = request_stats.filter(
        "open_ended OR missing_pages > 0 OR unusable_pages > 0 OR end_page < last_page"
    )
    report_cols = [*PAGINATION_KEY, "pages", "missing_pages", "unusable_pages"]
    return (
        lookup(pages, requests_with_errors, PAGINATION_KEY)
        .groupBy(*report_cols, "open_ended")
        .agg(F.count_if(page_no > F.col("end_page")).alias("pages_after_end"))
        .select(*report_cols, "pages_after_end", "open_ended")
    )


def _get_pages_within_caps(sales: SalesRuns) -> DataFrame:
    """Return the listing pages that a run requests, with the number of orders kept from each.

    A page is requested if all preceding pages had a next token and neither cap has been reached.
    """
    keyed_orders = F.filter("records", lambda order: has_order_key(order))
    page_summaries = checkpoint(
        sales.order_pages.select(
            "run_id",
            "page_no",
            floor_div(F.col("page_no"), _PAGES_PER_BLOCK).alias("block"),
            "usable",
            "has_next_token",
            "record_count",
            "canceled_count",
            keyed_orders.amazon_order_id.alias("order_ids"),
        )
    )
    increments = {
        "pages_before": F.lit(1),
        "orders_before": F.size("order_ids"),
        "ends_before": (~F.col("has_next_token")).cast("int"),
    }
    pages = sales.with_run(
        with_exclusive_running_totals(
            page_summaries, ["run_id"], "block", ["page_no"], increments
        )
    )
    remaining_pages = F.coalesce("max_pages", F.lit(DEFAULT_MAX_PAGES)) - F.col(
        "pages_before"
    )
    remaining_orders = F.coalesce("max_orders", F.lit(DEFAULT_MAX_ORDERS)) - F.col(
        "orders_before"
    )
    requested_pages = pages.filter(
        (F.col("ends_before") == 0) & (remaining_pages > 0) & (remaining_orders > 0)
    )
    return requested_pages.withColumn(
        "orders_kept", F.least(F.size("order_ids"), remaining_orders).cast("int")
    )
