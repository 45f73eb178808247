"""Streaming jobs over the order feed.

An order can reappear days later, so no watermark would be safe. These jobs keep their state in
Spark's state store, keyed by order, and in tables from which each micro-batch reads only the
relevant day partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.functions.dates import utc_date
from marketledger.functions.numbers import or_zero
from marketledger.functions.orders import has_order_key, net_units, order_flags
from marketledger.operators.merges import summarize_orders
from marketledger.operators.order_feed import ORDER_KEY, with_local_day
from marketledger.operators.processed_orders import (
    CHECKPOINT_KEY,
    filter_unprocessed_orders,
)
from marketledger.operators.skew import lookup
from marketledger.plans.current_state import to_order_states
from marketledger.plans.warehouse import Warehouse
from marketledger.session import checkpoint, materialize, run_concurrently
from marketledger.sources.inputs import Selection, collect_snapshot_dates
from marketledger.sources.marketplaces import Marketplaces
from marketledger.sources.schemas import DAY_KEY
from marketledger.sources.versioned_tables import BatchLog, KeyedTable
from marketledger.streaming.runner import run_stream

# Maps each live count column to the order flag that it counts.
_COUNTED_FLAGS = {
    "orders_count": "is_valid",
    "canceled_orders": "is_canceled",
    "non_amazon_orders": "is_non_amazon",
}
_COUNT_KEY = [*DAY_KEY, "country"]
_COUNT_SCHEMA = """
    seller_id bigint, scope string, snapshot_date date, country string,
    orders_count bigint, canceled_orders bigint, non_amazon_orders bigint"""
_MATCH_SCHEMA = """
    amazon_order_id string, first_received_at timestamp, timely_lines bigint,
    timely_units bigint, items_missing boolean"""


def emit_new_orders(
    feed_df: DataFrame,
    processed_df: DataFrame,
    marketplaces: Marketplaces,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Append each order to ``new_orders`` once per seller, scope and day; return that table.

    Orders in the static checkpoint ``processed_df`` are excluded. The output table is the job's
    only state, so duplicates are detected no matter how late they arrive.
    """
    events_df = with_local_day(feed_df.filter(has_order_key()), marketplaces).select(
        *DAY_KEY, *ORDER_KEY, "seq"
    )
    table = warehouse.table("new_orders")
    table.ensure(events_df.withColumnRenamed("amazon_order_id", "order_id").schema)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        orders_df = batch_df.groupBy(*DAY_KEY, *ORDER_KEY).agg(
            F.min("seq").alias("seq")
        )
        unprocessed_df = filter_unprocessed_orders(
            orders_df,
            Selection(days=collect_snapshot_dates(batch_df)).apply(processed_df),
        )
        table.append_missing(
            unprocessed_df.select(*CHECKPOINT_KEY, "seq"), key=CHECKPOINT_KEY
        )

    run_stream(events_df, warehouse, "new_orders", process_batch, trigger_interval)
    return table.read()


def maintain_live_order_counts(
    feed_df: DataFrame,
    marketplaces: Marketplaces,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Incrementally maintain ``live_order_counts`` per local day and country, and return it.

    The state store holds each order's latest state and every day it has been counted on. When an
    order changes, its previous contribution is retracted and the new one is added, so a
    micro-batch reads only the affected days and never recounts their other orders.
    """
    events_df = with_local_day(to_order_states(feed_df), marketplaces).withColumns(
        {**order_flags(), "country": marketplaces.country()}
    )
    changes_df = summarize_orders(
        events_df, F.collect_set("snapshot_date").alias("days")
    ).select(*ORDER_KEY, *_COUNT_KEY, *_COUNTED_FLAGS.values(), "days")
    spark = warehouse.spark
    name = "live_order_counts"
    key = [*ORDER_KEY, "snapshot_date"]
    schema = changes_df.drop("days").schema
    orders_table = KeyedTable(
        spark, warehouse.path("counted_orders"), schema, key, by_day=True
    )
    counts_table = KeyedTable(
        spark, warehouse.path(name), _COUNT_SCHEMA, _COUNT_KEY, by_day=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The streaming session ignores rebalance hints, so every task would write to every day.
        batch_df = materialize(batch_df, reader=spark)
        order_days_df = batch_df.select(
            *ORDER_KEY, F.explode("days").alias("snapshot_date")
        )
        partition_filter = Selection(days=collect_snapshot_dates(order_days_df))
        previous_df = orders_table.read(
            among=order_days_df, before=batch_id, days=partition_filter
        )
        deltas_df = checkpoint(
            _build_count_deltas(previous_df, -1).union(_build_count_deltas(batch_df, 1))
        )
        updated_df = (
            counts_table.read(
                among=deltas_df.select(*_COUNT_KEY),
                before=batch_id,
                days=partition_filter,
            )
            .unionByName(deltas_df)
            .groupBy(*_COUNT_KEY)
            .agg(*[F.sum(column).alias(column) for column in _COUNTED_FLAGS])
        )
        is_all_zero = F.greatest(*_COUNTED_FLAGS) == 0
        other_days = F.explode(F.array_remove("days", F.col("snapshot_date")))
        stale_keys_df = batch_df.select(*ORDER_KEY, other_days.alias("snapshot_date"))
        run_concurrently(
            spark,
            [
                lambda: orders_table.commit(batch_df, batch_id, deleted=stale_keys_df),
                lambda: counts_table.commit(
                    updated_df.filter(~is_all_zero),
                    batch_id,
                    updated_df.filter(is_all_zero),
                ),
            ],
        )

    run_stream(
        changes_df,
        warehouse,
        name,
        process_batch,
        trigger_interval,
        "update",
        [orders_table, counts_table],
    )
    return counts_table.read()


def match_orders_with_lines(
    feed_df: DataFrame,
    lines_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain ``orders_with_lines``, joining each order to lines received within an hour of it.

    An order is written as soon as it arrives and updated when its lines or an earlier event
    arrive in a later micro-batch. The state store holds each order's earliest ``received_at``.
    The line log is partitioned by arrival date, and a micro-batch reads only the days around
    those timestamps for the affected orders. Returns the table.
    """
    events_df = feed_df.filter(F.col("amazon_order_id") != "").select(
        *ORDER_KEY, "received_at"
    )
    affected_orders_df = (
        events_df.unionByName(lines_df.select(*ORDER_KEY), allowMissingColumns=True)
        .groupBy(*ORDER_KEY)
        .agg(F.min("received_at").alias("first_received_at"))
    )
    line_arrivals_df = lines_df.select(
        *[*ORDER_KEY, "order_item_id", "received_at"],
        net_units("quantity_ordered", "quantity_cancelled").alias("units"),
        utc_date("received_at").alias("snapshot_date"),
    )
    spark, name = warehouse.spark, "orders_with_lines"
    line_log = BatchLog(
        spark, warehouse.path("line_arrivals"), line_arrivals_df.schema, by_day=True
    )
    matches_table = KeyedTable(spark, warehouse.path(name), _MATCH_SCHEMA, ORDER_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        line_log.commit(batch_df.filter(F.isnotnull("order_item_id")), batch_id)
        orders_df = batch_df.select(*affected_orders_df.columns).filter(
            F.isnotnull("first_received_at")
        )
        date_bounds = [
            utc_date(F.expr(f"first_received_at {sign} INTERVAL 1 HOUR"))
            for sign in "-+"
        ]
        days = collect_snapshot_dates(
            orders_df.select(F.explode(F.array(*date_bounds)).alias("snapshot_date"))
        )
        matches_table.commit(
            _join_on_time_lines(orders_df, line_log.read(days=Selection(days=days))),
            batch_id,
        )

    changes_df = affected_orders_df.unionByName(
        line_arrivals_df, allowMissingColumns=True
    )
    run_stream(
        changes_df,
        warehouse,
        name,
        process_batch,
        trigger_interval,
        "update",
        [line_log, matches_table],
    )
    return matches_table.read()


def _build_count_deltas(orders_df: DataFrame, delta: int) -> DataFrame:
    """Set each count column to ``delta`` if the order has the matching flag, otherwise 0."""
    return orders_df.selectExpr(
        *_COUNT_KEY,
        *[
            f"if({flag}, {delta}L, 0) AS {name}"
            for name, flag in _COUNTED_FLAGS.items()
        ],
    )


def _join_on_time_lines(orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    time_diff_micros = F.abs(
        F.unix_micros("received_at") - F.unix_micros("first_received_at")
    )
    on_time_totals_df = (
        lookup(lines_df, orders_df, ORDER_KEY)
        .filter(time_diff_micros <= 3_600_000_000)
        .dropDuplicates([*ORDER_KEY, "order_item_id"])
        .groupBy(*ORDER_KEY)
        .agg(F.count("*").alias("timely_lines"), F.sum("units").alias("timely_units"))
    )
    return orders_df.join(on_time_totals_df, ORDER_KEY, "left").withColumns(
        {
            "items_missing": F.isnull("timely_lines"),
            "timely_lines": or_zero("timely_lines"),
            "timely_units": or_zero("timely_units"),
        }
    )
