"""Restate published daily sales to reflect late-arriving orders, order lines and cancellations."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.functions.numbers import or_zero
from marketledger.functions.orders import has_order_key
from marketledger.functions.text import or_empty
from marketledger.operators.order_feed import (
    ORDER_KEY,
    current_orders,
    join_order_lines,
    with_local_day,
)
from marketledger.operators.versions import newest_row
from marketledger.plans.warehouse import Warehouse
from marketledger.session import materialize, temporary_steps
from marketledger.sources.filesystem import Folder
from marketledger.sources.inputs import Inputs, Selection, collect_snapshot_dates
from marketledger.sources.marketplaces import Marketplaces
from marketledger.sources.order_index import OrderIndex
from marketledger.sources.schemas import DAY_KEY
from marketledger.sources.versioned_tables import BatchLog

_SCHEMA = """
    load_no int, seller_id bigint, scope string, snapshot_date date,
    orders_count bigint, units_sold bigint, orders_delta bigint, units_delta bigint"""


def restated_days(warehouse: Warehouse) -> BatchLog:
    """Return the log of each day's published versions, with deltas from the previous version."""
    return BatchLog(
        warehouse.spark, warehouse.path("restated_days"), _SCHEMA, by_day=True
    )


def restate_changed_days(
    inputs: Inputs, warehouse: Warehouse, cutoff: datetime | None = None
) -> DataFrame:
    """Load data received before ``cutoff`` (all data by default) and return the changed days.

    The cutoff is persisted first, so an interrupted load resumes with its original cutoff. If
    ``cutoff`` is not later than the previous one, nothing is appended and the last load is returned.
    Only input files containing orders for the affected days are read.
    """
    restatement_log = restated_days(warehouse)
    cutoff_folder = Folder(warehouse.spark, warehouse.path("restatements"))
    index = OrderIndex(inputs, warehouse.path("order_index"))
    index.catch_up()
    cutoff = (cutoff or index.last_arrival() + timedelta(microseconds=1)).astimezone(
        UTC
    )

    def read_cutoff(load_no: int) -> datetime | None:
        if load_no:
            return datetime.fromisoformat(
                cutoff_folder.read_bytes(f"load-{load_no}").decode()
            )
        return None

    def publish_load(load_no: int) -> None:
        time_range = read_cutoff(load_no - 1), read_cutoff(load_no)
        with temporary_steps():
            daily_metrics = _aggregate_affected_days(
                index, inputs.marketplaces, *time_range
            )
            restatement_log.commit(
                _compute_deltas(daily_metrics, restatement_log).withColumn(
                    "load_no", F.lit(load_no)
                ),
                load_no - 1,
            )

    last_load_no = restatement_log.next_version()
    if cutoff_folder.holds(f"load-{last_load_no + 1}"):
        last_load_no += 1
        publish_load(last_load_no)
    if not last_load_no or cutoff > read_cutoff(last_load_no):
        last_load_no += 1
        cutoff_folder.write_bytes(f"load-{last_load_no}", cutoff.isoformat().encode())
        publish_load(last_load_no)
    return restatement_log.written(last_load_no - 1)


def _aggregate_affected_days(
    index: OrderIndex,
    marketplaces: Marketplaces,
    since: datetime | None,
    cutoff: datetime,
) -> DataFrame:
    """Aggregate orders and units for every day that an order with new rows ever counted toward."""

    def filter_before_cutoff(
        feed: DataFrame, lines: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        is_before_cutoff = F.col("received_at") < cutoff
        order_versions = with_local_day(
            feed.filter(is_before_cutoff & has_order_key()), marketplaces
        )
        return order_versions, lines.filter(is_before_cutoff)

    feed, lines = filter_before_cutoff(index.feed, index.lines)
    if not since:
        # The initial load covers every day, and there are no published metrics to reset to zero.
        return materialize(
            _aggregate_daily_metrics(
                _get_valid_orders(feed).dropna(subset=DAY_KEY), lines
            )
        )
    feed, _ = filter_before_cutoff(*index.rows_of(index.orders_received(since, cutoff)))
    affected_days = materialize(feed.select(*DAY_KEY).distinct())
    feed, lines = filter_before_cutoff(
        *index.rows_of(
            index.orders_near(Selection(days=collect_snapshot_dates(affected_days)))
        )
    )
    valid_orders = _get_valid_orders(feed).join(affected_days, DAY_KEY, "left_semi")
    return materialize(_aggregate_daily_metrics(valid_orders, lines, affected_days))


def _get_valid_orders(feed: DataFrame) -> DataFrame:
    # A nullable join key would add a null filter to the order lines join and rescan the feed.
    order_id = or_empty("amazon_order_id").alias("amazon_order_id")
    return current_orders(feed).filter("is_valid").select(order_id, *DAY_KEY)


def _aggregate_daily_metrics(
    valid_orders: DataFrame, lines: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Aggregate orders and units per day, zero-filling any ``days`` without sales.

    Both uses of ``valid_orders`` need the same columns, so they share one feed scan and shuffle.
    """
    units = join_order_lines(valid_orders, lines, "units").drop(*ORDER_KEY)
    combined_df = valid_orders.unionByName(units, allowMissingColumns=True)
    if days is not None:
        combined_df = combined_df.unionByName(days, allowMissingColumns=True)
    return combined_df.groupBy(*DAY_KEY).agg(
        F.count("amazon_order_id").alias("orders_count"),
        or_zero(F.sum("units")).alias("units_sold"),
    )


def _compute_deltas(daily_metrics: DataFrame, days: BatchLog) -> DataFrame:
    versions = days.read(
        daily_metrics.select(*DAY_KEY),
        days=Selection(days=collect_snapshot_dates(daily_metrics)),
    )
    published_metrics = newest_row(versions, DAY_KEY, ["load_no"]).selectExpr(
        *DAY_KEY, "orders_count AS old_orders", "units_sold AS old_units"
    )
    delta_columns = {
        "orders_delta": F.col("orders_count") - or_zero("old_orders"),
        "units_delta": F.col("units_sold") - or_zero("old_units"),
    }
    deltas_df = daily_metrics.join(published_metrics, DAY_KEY, "left").withColumns(
        delta_columns
    )
    return deltas_df.filter("orders_delta != 0 OR units_delta != 0")
