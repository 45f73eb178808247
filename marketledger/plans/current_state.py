"""Current-state tables, maintained incrementally by merging incoming batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketledger.functions.orders import has_order_key
from marketledger.operators.history import current_asin_sales
from marketledger.operators.merges import (
    build_asin_change_log,
    summarize_orders,
    find_superseded_days,
)
from marketledger.operators.skew import lookup
from marketledger.plans.warehouse import Warehouse
from marketledger.session import checkpoint, run_concurrently
from marketledger.sources.inputs import Selection, collect_snapshot_dates
from marketledger.sources.schemas import DAY_KEY, INPUT_SCHEMAS
from marketledger.sources.versioned_tables import BatchLog, KeyedTable

CURRENT_ORDER_SCHEMA = """
    amazon_order_id string, seq bigint, seller_id bigint, scope string, marketplace_id string,
    order_status string, sales_channel string, created_at timestamp, updated_at timestamp,
    first_received_at timestamp"""


class _CurrentOrders(BatchLog):
    """A log with one batch summary per version, merged on read and during compaction."""

    def _resolve(self, rows: DataFrame) -> DataFrame:
        return summarize_orders(rows)


def current_orders_table(warehouse: Warehouse) -> BatchLog:
    """Return the table containing the latest state of each order."""
    return _CurrentOrders(
        warehouse.spark, warehouse.path("current_orders"), CURRENT_ORDER_SCHEMA
    )


def to_order_states(feed: DataFrame) -> DataFrame:
    """Keep feed rows that have both keys and project them to the current orders schema."""
    valid_rows = feed.filter(has_order_key()).withColumnRenamed(
        "received_at", "first_received_at"
    )
    return valid_rows.select(*StructType.fromDDL(CURRENT_ORDER_SCHEMA).names)


def current_asin_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table containing product sales from each day's latest run."""
    path = warehouse.path("current_asin_sales")
    schema = INPUT_SCHEMAS["asin_daily_history"]
    return KeyedTable(
        warehouse.spark, path, schema, DAY_KEY, many_per_key=True, by_day=True
    )


def merge_order_delivery(batch: DataFrame, warehouse: Warehouse) -> None:
    """Upsert feed rows into the current orders table and quarantine rows with missing keys.

    The merge is idempotent and independent of batch order. It does not read the stored
    orders, so its cost depends only on the batch size.
    """
    table = current_orders_table(warehouse)
    invalid_rows = batch.filter(~F.coalesce(has_order_key(), F.lit(False)))
    run_concurrently(
        warehouse.spark,
        [
            lambda: table.commit(summarize_orders(to_order_states(batch))),
            lambda: warehouse.table("keyless_order_rows").append_missing(
                invalid_rows, key=["seq"]
            ),
        ],
    )


def merge_asin_runs(runs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite each day of current product sales for which ``runs`` contains a newer run.

    Returns the change log. Other days are left unchanged, so the merge is idempotent.
    """
    table = current_asin_table(warehouse)
    existing = table.read(
        among=runs.select(*DAY_KEY), days=Selection(days=collect_snapshot_dates(runs))
    )
    stale_days = checkpoint(find_superseded_days(existing, runs))
    version = table.next_version()
    table.commit(
        current_asin_sales(lookup(runs, stale_days, DAY_KEY, "left_semi")), version
    )
    return build_asin_change_log(
        lookup(existing, stale_days, DAY_KEY, "left_semi"), table.written(version)
    )
