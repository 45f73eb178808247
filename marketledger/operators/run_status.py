"""Status, failure stage and summary metrics of each sales run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.functions.http import error_message, is_success
from marketledger.functions.numbers import or_zero, total
from marketledger.functions.reuse import built_once
from marketledger.operators.sales import sales_measures
from marketledger.operators.sales_runs import SalesRuns
from marketledger.operators.skew import lookup

# Run statuses other than the HTTP status of a failed request.
STATUS_OK = "200"
STATUS_NO_ITEMS = "ORDER_ITEMS_EMPTY"
STATUS_INSERT_FAILED = "BQ_INSERT_FAILED"

SUMMARY_COUNT_COLUMNS = ["orders_count", "units_sold", "items_rows_count"]

_ITEM_ERROR_MESSAGES = {
    "no_response": "no item response was landed",
    "nested_too_deep": "the item response is nested too deeply to parse",
    "not_json_object": "the item response is not a JSON object",
    "items_key_missing": "the item response has no OrderItems",
    "bad_quantity": "a QuantityOrdered is not a number",
}


def run_totals(sales: SalesRuns) -> DataFrame:
    """Return each run with its counts, first failed orders page and first failed item request.

    The counts cover all readable data and are 0 for a run without data.
    """
    error_cols = ["page_no", "http_status", "error_body", "too_deep"]
    unusable_page = F.when(~F.col("usable"), F.struct(*error_cols))
    page_stats = sales.order_pages.groupBy("run_id").agg(
        F.count("*").alias("pages_landed"),
        F.count_if("usable").alias("usable_pages"),
        F.sum("record_count").alias("orders_raw_total"),
        F.sum("canceled_count").alias("orders_canceled_total"),
        F.min(unusable_page).alias("failed_page"),
    )
    order_stats = sales.order_totals.groupBy("run_id").agg(
        F.sum("times_listed").alias("parsed_orders_len"),
        *sales_measures(),
        total(F.col("times_listed") * F.col("line_count")).alias("items_rows_count"),
        first_failed_order().alias("failed_order"),
    )
    count_cols = {*page_stats.columns, *order_stats.columns} - {
        "run_id",
        "failed_page",
        "failed_order",
    }
    return (
        sales.runs.join(page_stats, "run_id", "left")
        .join(order_stats, "run_id", "left")
        .fillna(0, list(count_cols))
    )


def compute_run_status(sales: SalesRuns) -> DataFrame:
    """Return :func:`run_totals` with ``ok``, ``stage``, ``status`` and ``error`` added.

    The stage is the first step that failed: ``orders_list``, ``fetch_order_items``, or
    ``order_items`` if a non-dry run has valid orders but no order lines. The summary counts
    are null after a failed fetch, because they would be incomplete.
    """
    fetch_succeeded = F.col("stage").isin("order_items", "complete")
    return (
        run_totals(sales)
        .select("*", F.inline(F.array(_run_outcome())))
        .withColumn("ok", F.col("stage") == "complete")
        .withColumns(
            {
                name: F.when(fetch_succeeded, F.col(name))
                for name in SUMMARY_COUNT_COLUMNS
            }
        )
        .drop("failed_page", "failed_order")
    )


def with_asin_row_count(totals: DataFrame, sales: SalesRuns) -> DataFrame:
    """Add ``asin_stats_count``, the number of ASIN sales rows each run produces."""
    lines = sales.lines.filter(F.col("asin") != "")
    asin_counts = (
        lookup(lines, sales.orders, ["run_id", "amazon_order_id"])
        .groupBy("run_id")
        .agg(F.count_distinct("marketplace_id", "asin").alias("asin_stats_count"))
    )
    return totals.join(asin_counts, "run_id", "left").fillna(0, ["asin_stats_count"])


def first_failed_order() -> Column:
    """Aggregate order totals to find the first listed order whose item request failed."""
    failed_order = F.struct("first_seq", "amazon_order_id", "item_failure")
    return F.min(F.when(F.isnotnull("item_failure"), failed_order))


def item_error_message(failed_order: Column) -> Column:
    """Return the error message for a :func:`first_failed_order` result, or null if none failed."""
    failure = failed_order.item_failure
    reason = F.when(
        failure.fault == "http_error",
        error_message(failure.http_status, failure.error_body),
    )
    for fault, description in _ITEM_ERROR_MESSAGES.items():
        reason = reason.when(failure.fault == fault, description)
    return F.concat(reason, F.lit(" (order "), failed_order.amazon_order_id, F.lit(")"))


@built_once
def _run_outcome() -> Column:
    page = F.col("failed_page")
    order = F.col("failed_order")
    no_pages = F.col("pages_landed") == 0
    no_items = (
        ~F.col("dry") & (F.col("orders_count") > 0) & (F.col("items_rows_count") == 0)
    )

    def build_outcome(
        stage: str, status: Column | str, error: Column | str | None
    ) -> Column:
        return F.struct(
            F.lit(stage).alias("stage"),
            F.lit(status).cast("string").alias("status"),
            F.lit(error).cast("string").alias("error"),
        )

    page_error = (
        F.when(page.too_deep, "an orders page is nested too deeply to parse")
        .when(is_success(page.http_status), "an orders page is not a JSON object")
        .otherwise(error_message(page.http_status, page.error_body))
    )
    item_status = or_zero(
        F.when(
            order.item_failure.fault != "bad_quantity", order.item_failure.http_status
        )
    )
    return (
        F.when(no_pages, build_outcome("orders_list", "0", "no orders page was landed"))
        .when(
            page.isNotNull(),
            build_outcome("orders_list", or_zero(page.http_status), page_error),
        )
        .when(
            order.isNotNull(),
            build_outcome("fetch_order_items", item_status, item_error_message(order)),
        )
        .when(
            no_items,
            build_outcome(
                "order_items", STATUS_NO_ITEMS, "orders were sold without lines"
            ),
        )
        .otherwise(build_outcome("complete", STATUS_OK, None))
    )
