"""Resolve entry point calls to snapshot dates and time windows, and match orders to them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.functions import dates
from marketledger.functions.numbers import or_zero
from marketledger.functions.orders import filters_by_update_time
from marketledger.functions.scopes import api_region, fba_pools, normalize_scope
from marketledger.functions.text import non_empty
from marketledger.operators.skew import lookup
from marketledger.operators.versions import get_top_n_per_key
from marketledger.sources.marketplaces import Marketplaces

PREVIEW_ORDERS = 5

_SLOT_SECONDS = 300
_WINDOW_KEY = ["seller_id", "scope", "window_start", "window_end"]
_SPAN_KEY = ["seller_id", "scope", "grain", "span_start"]


def resolve_calls(calls: DataFrame, marketplaces: Marketplaces) -> DataFrame:
    """Normalise ``scope``, and add each call's ``time_zone``, ``snapshot_date`` and window.

    Daily calls use ``date_param`` (null if invalid) and default to yesterday in the scope's
    time zone. Other calls use the UTC date of the call. The window covers that local day.
    """
    time_zone = F.col("time_zone")
    snapshot_date = (
        F.when(F.col("route") != "daily", dates.utc_date("called_at"))
        .when(non_empty("date_param"), dates.parse_date_by_position("date_param"))
        .otherwise(F.date_sub(dates.local_date("called_at", time_zone), 1))
    )
    return (
        calls.withColumn("scope", normalize_scope("scope"))
        .withColumn("known_scope", marketplaces.knows_scope())
        .withColumn("time_zone", marketplaces.time_zone())
        .withColumn("snapshot_date", snapshot_date)
        .withColumn("window_start", dates.day_start("snapshot_date", time_zone))
        .withColumn("window_end", dates.day_end("snapshot_date", time_zone))
    )


def build_call_windows(calls: DataFrame, marketplaces: Marketplaces) -> DataFrame:
    """Return the API region, date, UTC window and pools for each daily or inventory call."""
    resolved = resolve_calls(
        calls.filter(F.col("route").isin("daily", "inventory")), marketplaces
    )
    is_daily = F.col("route") == "daily"
    window_hours = dates.seconds_between("window_start", "window_end") / 3600
    return resolved.select(
        "call_id",
        "scope",
        api_region("scope").alias("region"),
        "known_scope",
        "time_zone",
        "snapshot_date",
        F.when(is_daily, dates.iso_utc("window_start")).alias("start_utc"),
        F.when(is_daily, dates.iso_utc("window_end")).alias("end_utc"),
        F.when(is_daily, window_hours.cast("int")).alias("window_hours"),
        F.when(~is_daily, fba_pools(F.col("scope")))
        .otherwise(F.array())
        .alias("fba_pools"),
    )


def filter_orders_by_window(
    orders: DataFrame,
    marketplaces: Marketplaces,
    scope: str,
    start: datetime,
    end: datetime,
    filter_mode: str = "Created",
) -> DataFrame:
    """Return orders in the scope's marketplaces from ``start`` (inclusive) to ``end`` (exclusive).

    Both predicates compare a plain column with literals, so they push down to the Parquet scan.
    """
    timestamp = _filter_timestamp(F.lit(filter_mode))
    in_scope = F.col("marketplace_id").isin(marketplaces.ids(scope))
    return orders.filter(in_scope & (timestamp >= start) & (timestamp < end))


def match_orders_to_calls(
    calls: DataFrame, orders: DataFrame, marketplaces: Marketplaces
) -> DataFrame:
    """Return the orders in each daily call's window, matched on creation or update time.

    Order timestamps are converted to local dates first, turning a range join into an equi-join.
    """
    join_key = ["seller_id", "scope", "by_update", "snapshot_date"]
    daily_calls = (
        resolve_calls(calls.filter("route = 'daily'"), marketplaces)
        .withColumn("by_update", filters_by_update_time("filter_mode"))
        .select("call_id", *join_key)
    )
    dated_orders = (
        _with_marketplace_scope(orders, marketplaces)
        .selectExpr(
            "*",
            "stack(2, false, created_at, true, updated_at) AS (by_update, matched_at)",
        )
        .withColumn(
            "snapshot_date", dates.local_date("matched_at", marketplaces.time_zone())
        )
    )
    return dated_orders.join(daily_calls, join_key).select(
        "call_id",
        "amazon_order_id",
        "snapshot_date",
        marketplaces.country().alias("country"),
        "matched_at",
    )


def preview_orders(
    calls: DataFrame, orders: DataFrame, marketplaces: Marketplaces
) -> DataFrame:
    """Count the orders created in each preview call's window and list the first five IDs.

    The window starts at ``created_after`` if provided. ``ok`` is false for unknown scopes.
    """
    preview_calls = resolve_calls(
        calls.filter("route = 'preview'"), marketplaces
    ).withColumn("window_start", F.coalesce("created_after", "window_start"))
    windows = preview_calls.filter("known_scope").select(*_WINDOW_KEY).distinct()
    summaries = _summarize_windows(
        windows, _with_marketplace_scope(orders, marketplaces), marketplaces
    )
    result_columns = {
        "window_start": F.col("window_start"),
        "window_end": F.col("window_end"),
        "orders_found": or_zero("orders_found"),
        "first_order_ids": F.coalesce("first_order_ids", F.array()),
    }
    is_known_scope = F.col("known_scope")
    return lookup(preview_calls, summaries, _WINDOW_KEY, "left").select(
        "call_id",
        is_known_scope.alias("ok"),
        *[
            F.when(is_known_scope, column).alias(name)
            for name, column in result_columns.items()
        ],
    )


def _summarize_windows(
    windows: DataFrame, orders: DataFrame, marketplaces: Marketplaces
) -> DataFrame:
    """Count and sample the orders in each window. Windows must end at local midnight.

    Joining a large seller's windows to all of that seller's orders would be quadratic. Instead,
    orders are pre-aggregated into time buckets at three grains. A window is covered by full days,
    the remaining five-minute slots of its first day, and the remaining instants of its first slot.
    """
    time_zone = marketplaces.time_zone()
    start = F.col("window_start")
    end = F.col("window_end")
    spans = (
        windows.select("*", F.inline(_time_buckets(start, time_zone)))
        .filter((F.col("grain") == "day") | (F.col("span_start") < start))
        .drop("cell_start")
    )
    time_bounds = windows.groupBy("seller_id", "scope").agg(
        F.min(start).alias("earliest"), F.max(end).alias("latest")
    )
    orders_in_range = lookup(orders, time_bounds, ["seller_id", "scope"]).filter(
        "earliest <= created_at AND created_at < latest"
    )
    bucketed = orders_in_range.select(
        "seller_id",
        "scope",
        "seq",
        "amazon_order_id",
        F.inline(_time_buckets(F.col("created_at"), time_zone)),
    )
    bucketed = lookup(
        bucketed, spans.select(*_SPAN_KEY).distinct(), _SPAN_KEY, "left_semi"
    )

    def join_to_windows(summaries: DataFrame) -> DataFrame:
        bucket_start = F.col("cell_start")
        return summaries.join(spans, _SPAN_KEY).filter(
            (start <= bucket_start) & (bucket_start < end)
        )

    bucket_key = [*_SPAN_KEY, "cell_start"]
    counts = (
        join_to_windows(bucketed.groupBy(*bucket_key).count())
        .groupBy(*_WINDOW_KEY)
        .agg(F.sum("count").alias("orders_found"))
    )
    candidates = join_to_windows(
        get_top_n_per_key(bucketed, bucket_key, ["seq"], PREVIEW_ORDERS)
    )
    sorted_orders = F.sort_array(F.collect_list(F.struct("seq", "amazon_order_id")))
    samples = (
        get_top_n_per_key(candidates, _WINDOW_KEY, ["seq"], PREVIEW_ORDERS)
        .groupBy(*_WINDOW_KEY)
        .agg(sorted_orders.amazon_order_id.alias("first_order_ids"))
    )
    return counts.join(samples, _WINDOW_KEY)


def _time_buckets(timestamp: Column, time_zone: Column) -> Column:
    """Return a timestamp's day, slot and instant buckets, each with its parent span's start."""
    midnight = dates.day_start(dates.local_date(timestamp, time_zone), time_zone)
    seconds = F.unix_seconds(timestamp)
    slot = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(_SLOT_SECONDS)))
    epoch = F.timestamp_seconds(F.lit(0))
    grains = [
        ("day", epoch, midnight),
        ("slot", midnight, slot),
        ("instant", slot, timestamp),
    ]
    return F.array(
        *[
            F.struct(
                F.lit(name).alias("grain"),
                span.alias("span_start"),
                bucket.alias("cell_start"),
            )
            for name, span, bucket in grains
        ]
    )


def _with_marketplace_scope(orders: DataFrame, marketplaces: Marketplaces) -> DataFrame:
    """Replace the fetch scope with the marketplace's scope, as the API filters by marketplace."""
    return orders.withColumn("scope", marketplaces.scope()).dropna(subset=["scope"])


def _filter_timestamp(filter_mode: Column) -> Column:
    use_update_time = filters_by_update_time(filter_mode)
    return F.when(use_update_time, F.col("updated_at")).otherwise(F.col("created_at"))
