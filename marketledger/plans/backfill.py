"""Backfill daily sales for multiple days in one run from typed orders and order lines."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.operators.history import ASIN_KEY
from marketledger.operators.order_feed import (
    current_orders,
    find_integrity_issues,
    orders_near,
)
from marketledger.operators.order_sales import (
    aggregate_daily_asin_sales,
    aggregate_daily_country_sales,
)
from marketledger.plans.warehouse import Warehouse
from marketledger.session import checkpoint, temporary_steps
from marketledger.sources.bucketed_orders import BucketedOrders
from marketledger.sources.inputs import ALL_PARTITIONS, Inputs, Selection
from marketledger.sources.order_index import OrderIndex
from marketledger.sources.schemas import DAY_KEY
from marketledger.sources.tables import Table

_BUCKETED = "bucketed_orders"
_INDEX = "order_index"


def check_order_lines(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Record the rows a backfill would drop, clamp or map to UNK, and count them per seller.

    Counts cover the current input only. ``order_findings`` stores findings without duplicates.
    """
    findings = find_integrity_issues(
        inputs.read("order_feed"), inputs.read("order_lines"), inputs.marketplaces
    )
    findings = checkpoint(findings)
    warehouse.table("order_findings").append_missing(findings)
    return findings.groupBy("seller_id", "issue").agg(F.count("*").alias("affected"))


def bucket_orders(
    inputs: Inputs, warehouse: Warehouse, buckets: int | None = None
) -> None:
    """Create bucketed copies of the orders and lines for later backfills to update and read.

    The one-time shuffle pays off from the second backfill onward.
    """
    BucketedOrders(inputs, warehouse.path(_BUCKETED)).catch_up(buckets)


def backfill_asin_sales(
    inputs: Inputs,
    warehouse: Warehouse,
    run_id: str,
    selection: Selection = ALL_PARTITIONS,
    now: datetime | None = None,
) -> DataFrame:
    """Append the selected days to ``sales_asin_daily`` as one run, and return its rows."""
    feed, lines, is_bucketed = _read_orders_and_lines(
        inputs, warehouse, selection, ["created_at"]
    )
    rows = aggregate_daily_asin_sales(
        current_orders(feed), lines, inputs.marketplaces, is_bucketed
    )
    rows = rows.withColumn("excluded_non_amazon_orders", F.lit(None).cast("bigint"))
    return _append_run(
        warehouse.table("sales_asin_daily"), rows, ASIN_KEY, run_id, selection, now
    )


def backfill_country_sales(
    inputs: Inputs,
    warehouse: Warehouse,
    run_id: str,
    selection: Selection = ALL_PARTITIONS,
    now: datetime | None = None,
) -> DataFrame:
    """Append the selected days to ``country_sales_backfill`` as one run, and return its rows.

    Uses a separate table because the run contains each day under both filter modes, which the
    latest-sales views cannot distinguish.
    """
    feed, lines, _ = _read_orders_and_lines(
        inputs, warehouse, selection, ["created_at", "updated_at"]
    )
    rows = aggregate_daily_country_sales(
        current_orders(feed), lines, inputs.marketplaces
    )
    key = ["filter_mode", *DAY_KEY, "country_code"]
    return _append_run(
        warehouse.table("country_sales_backfill"), rows, key, run_id, selection, now
    )


def backfill_in_slices(
    backfill_fn: Callable[..., DataFrame],
    inputs: Inputs,
    warehouse: Warehouse,
    run_id: str,
    selection: Selection = ALL_PARTITIONS,
    slice_days: int = 7,
) -> DataFrame:
    """Run ``backfill_fn`` in slices of ``slice_days`` days, most recent first.

    The result matches a single backfill over all days. The order index prunes each slice to the
    files containing its orders, so shuffle size depends on the slice rather than the full history.
    Recent days are corrected first, and an interruption loses only the slice in progress.
    """
    if slice_days < 1:
        raise ValueError("a slice must have at least one day")
    index = OrderIndex(inputs, warehouse.path(_INDEX))
    index.catch_up()
    days = [day for day in reversed(index.days()) if selection.has_day(day)]
    slice_results = []
    for start in range(0, len(days) or 1, slice_days):
        slice_filter = Selection(selection.scopes, days[start : start + slice_days])
        with temporary_steps():
            slice_results.append(backfill_fn(inputs, warehouse, run_id, slice_filter))
    return reduce(DataFrame.union, slice_results)


def _read_orders_and_lines(
    inputs: Inputs,
    warehouse: Warehouse,
    selection: Selection,
    timestamp_columns: Sequence[str],
) -> tuple[DataFrame, DataFrame, bool]:
    """Return the order feed and lines needed for the selected days, and whether they are bucketed.

    With a date filter and an existing order index, only files containing matching orders are read.
    """
    if (
        selection.restricts_days
        and (index := OrderIndex(inputs, warehouse.path(_INDEX))).loads()
    ):
        index.catch_up()
        return *index.rows_of(index.orders_near(selection, timestamp_columns)), False
    bucketed = BucketedOrders(inputs, warehouse.path(_BUCKETED))
    if bucketed.is_usable():
        bucketed.catch_up()
    if bucketed.is_usable():
        return *bucketed.read(), True
    return (
        *orders_near(bucketed.feed, bucketed.lines, selection, timestamp_columns),
        False,
    )


def _append_run(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    run_id: str,
    selection: Selection,
    now: datetime | None,
) -> DataFrame:
    """Append rows under ``run_id``. A restarted run reuses the timestamp of its first attempt."""
    run_filter = F.col("run_id") == run_id
    timestamp = F.lit(now or datetime.now(UTC).replace(microsecond=0))
    if table.has_files():
        timestamp = F.coalesce(
            table.read().filter(run_filter).agg(F.min("ingested_at")).scalar(),
            timestamp,
        )
    run_rows = selection.apply(rows).withColumns(
        {"run_id": F.lit(run_id), "ingested_at": timestamp}
    )
    table.append_missing(run_rows, key=["run_id", *key])
    return selection.apply(table.read()).filter(run_filter)
