"""Transformations on typed orders and lines: current state, status history and integrity checks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketledger.functions.dates import epoch_hour, local_date
from marketledger.functions.numbers import or_zero
from marketledger.functions.orders import (
    has_order_key,
    net_units,
    order_flags,
    status_label,
)
from marketledger.functions.scopes import UNKNOWN_COUNTRY
from marketledger.functions.text import non_empty
from marketledger.operators.skew import lookup
from marketledger.operators.versions import newest_row
from marketledger.sources.inputs import ALL_PARTITIONS, Selection
from marketledger.sources.marketplaces import Marketplaces

ORDER_KEY = ["amazon_order_id"]

# Sort columns for an order's states. The arrival sequence number breaks ties.
STATE_ORDER = ["updated_at", "seq"]


def current_orders(feed: DataFrame) -> DataFrame:
    """Return the latest state of each order that has both keys, with its sale flags."""
    keyed_orders = feed.filter(has_order_key()).withColumns(order_flags())
    return newest_row(keyed_orders, ORDER_KEY, STATE_ORDER)


def with_local_day(
    orders: DataFrame, marketplaces: Marketplaces, timestamp_col: str = "created_at"
) -> DataFrame:
    """Add ``snapshot_date``: the date of ``timestamp_col`` in the time zone of the order's scope."""
    return orders.withColumn(
        "snapshot_date", local_date(timestamp_col, marketplaces.time_zone())
    )


def orders_near(
    feed: DataFrame,
    lines: DataFrame,
    partition_filter: Selection,
    timestamp_cols: Sequence[str] = ("created_at",),
) -> tuple[DataFrame, DataFrame]:
    """Filter the feed and lines to orders whose ``timestamp_cols`` may fall on a selected day.

    Candidate ids come from a scan with the time range pushed down, so only those orders are ranked.
    All of their rows are kept, since an order's latest state may lie outside the range.
    """
    if partition_filter == ALL_PARTITIONS:
        return feed, lines
    start, end = partition_filter.span

    def in_range(name: str) -> Column:
        # Pad the range by one day on each side, which covers any UTC offset.
        after_start = F.col(name) >= _utc_midnight(start, -1) if start else F.lit(True)
        return after_start & (
            F.col(name) < _utc_midnight(end, 2) if end else F.lit(True)
        )

    candidates = (
        Selection(partition_filter.scopes)
        .apply(feed)
        .filter(reduce(or_, map(in_range, timestamp_cols)))
    )
    ids = candidates.select(*ORDER_KEY).distinct()
    return lookup(feed, ids, ORDER_KEY, "left_semi"), lookup(
        lines, ids, ORDER_KEY, "left_semi"
    )


def join_order_lines(
    orders: DataFrame, lines: DataFrame, *line_cols: str, bucketed: bool = False
) -> DataFrame:
    """Join lines to ``orders`` and deduplicate, keeping ``line_cols`` and all order columns.

    ``line_cols`` may include the derived net ``units``. Prune unneeded ``orders`` columns first.

    Deduplication runs after the join, which has already co-located each order's lines. The lines,
    the largest input, are therefore shuffled once for the join and all per-order operations.
    Tables that are ``bucketed`` by order are not shuffled at all.
    """
    with_units = lines.withColumn(
        "units", net_units("quantity_ordered", "quantity_cancelled")
    )
    projected_lines = with_units.select(*ORDER_KEY, "order_item_id", *line_cols)
    join = DataFrame.join if bucketed else lookup
    return join(projected_lines, orders, ORDER_KEY).distinct()


def build_status_periods(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history, with one row per order and period of unchanged status.

    A stuck producer can resend one order indefinitely, so to avoid skew no window spans all its rows.
    Changes are detected within hourly blocks, which are then merged using one summary per block.
    """
    status_events = newest_row(
        feed.filter(F.col("amazon_order_id") != ""), [*ORDER_KEY, "updated_at"], ["seq"]
    ).select(
        *ORDER_KEY,
        # A nullable key would add a filter to only one side of the join below, preventing plan reuse.
        or_zero(epoch_hour("updated_at")).alias("block"),
        F.col("updated_at").alias("valid_from"),
        status_label("order_status").alias("status"),
    )
    block_key = [*ORDER_KEY, "block"]
    block_window = Window.partitionBy(*block_key).orderBy("valid_from")
    changes = (
        status_events.withColumn("status_before", F.lag("status").over(block_window))
        .filter("NOT status <=> status_before")
        .withColumns(
            {
                "change_no": F.row_number().over(block_window),
                "next_change": F.lead("valid_from").over(block_window),
            }
        )
    )
    valid_to = F.coalesce("next_change", "next_opening")
    return (
        changes.join(_resolve_block_boundaries(changes), block_key)
        .filter("change_no > carried")
        .select(
            *ORDER_KEY,
            F.expr("int(periods_before + change_no - carried)").alias("period_no"),
            "status",
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def find_integrity_issues(
    feed: DataFrame, lines: DataFrame, marketplaces: Marketplaces
) -> DataFrame:
    """Return one row per feed row, order or line and ``issue`` that sales would silently ignore."""
    missing_key_issues = feed.filter(~F.coalesce(has_order_key(), F.lit(False))).select(
        "seller_id", F.lit("keyless_order_row").alias("issue"), *ORDER_KEY, "seq"
    )
    order_checks = {
        "unknown_marketplace": marketplaces.country() == UNKNOWN_COUNTRY,
        "order_without_lines": F.isnull("matched"),
    }
    order_issues = _with_match_flag(current_orders(feed), lines).select(
        "seller_id", _explode_issues(order_checks), *ORDER_KEY, "seq"
    )
    line_checks = {
        "line_without_order": F.isnull("matched"),
        "line_without_asin": ~non_empty("asin"),
        "quantity_missing": F.isnull("quantity_ordered"),
        "over_cancelled": or_zero("quantity_cancelled") > or_zero("quantity_ordered"),
    }
    line_issues = _with_match_flag(lines, feed.filter(has_order_key())).select(
        "seller_id", _explode_issues(line_checks), *ORDER_KEY, "order_item_id"
    )
    return missing_key_issues.unionByName(order_issues).unionByName(
        line_issues.distinct(), allowMissingColumns=True
    )


def _utc_midnight(day: date, offset_days: int) -> datetime:
    return datetime.combine(day + timedelta(days=offset_days), time(), UTC)


def _resolve_block_boundaries(changes: DataFrame) -> DataFrame:
    """For each block of an order, count earlier periods and find the next period start after it.

    ``carried`` is 1 if the block's first change only repeats the previous block's last status.
    """
    summaries = changes.groupBy(*ORDER_KEY, "block").agg(
        F.count("*").alias("changes"),
        F.min(F.struct("valid_from", "status", "next_change")).alias("first"),
        F.max_by("status", "valid_from").alias("last_status"),
    )
    order_window = Window.partitionBy(*ORDER_KEY).orderBy("block")
    preceding_window = order_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = order_window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    same_status = (
        F.lag("last_status")
        .over(order_window)
        .eqNullSafe(F.col("first.status"))
        .cast("int")
    )
    first_period_start = F.expr("if(carried = 1, first.next_change, first.valid_from)")
    return summaries.withColumn("carried", same_status).select(
        *ORDER_KEY,
        "block",
        "carried",
        or_zero(F.sum(F.expr("changes - carried")).over(preceding_window)).alias(
            "periods_before"
        ),
        F.min(first_period_start).over(following_window).alias("next_opening"),
    )


def _with_match_flag(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    ids = reference_df.select(*ORDER_KEY).distinct().withColumn("matched", F.lit(True))
    return lookup(df, ids, ORDER_KEY, "left")


def _explode_issues(conditions: dict[str, Column]) -> Column:
    issues = F.array(
        *[F.when(condition, issue) for issue, condition in conditions.items()]
    )
    return F.explode(F.array_compact(issues)).alias("issue")
