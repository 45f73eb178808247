"""Incrementally load the order-by-product fact table."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.functions.scopes import api_region
from marketledger.operators.order_feed import (
    ORDER_KEY,
    current_orders,
    orders_near,
    with_local_day,
)
from marketledger.operators.processed_orders import (
    CHECKPOINT_KEY,
    order_asin_facts,
    filter_unprocessed_orders,
)
from marketledger.plans.warehouse import Warehouse
from marketledger.session import (
    checkpoint,
    materialize,
    run_concurrently,
    temporary_steps,
)
from marketledger.sources.inputs import (
    ALL_PARTITIONS,
    Inputs,
    Selection,
    collect_snapshot_dates,
)
from marketledger.sources.order_index import OrderIndex

# Stores the high-water mark: the last index load whose orders have all been checkpointed.
_PROGRESS_FILE = "_facts_loaded"


def load_order_facts(
    inputs: Inputs,
    warehouse: Warehouse,
    selection: Selection = ALL_PARTITIONS,
    now: datetime | None = None,
) -> DataFrame:
    """Append facts for unprocessed orders, then record those orders in the checkpoint table.

    The warehouse's checkpoint table is seeded from the input checkpoint. If the job fails between
    the two writes, the orders are not checkpointed, so the next execution reprocesses them and
    appends only the missing facts. Returns the appended facts.

    After a full load, only orders in newer files can be unprocessed. Later executions read just
    the files containing those orders and the checkpoint partitions for their dates.
    """
    load_timestamp = F.lit(now or datetime.now(UTC).replace(microsecond=0))
    index = OrderIndex(inputs, warehouse.path("order_index"))
    checkpoint_table = warehouse.table("orders_checkpoint")

    def select_current_orders(feed: DataFrame) -> DataFrame:
        return selection.apply(
            with_local_day(current_orders(feed), inputs.marketplaces)
        )

    def load_new_orders(
        orders: DataFrame, lines: DataFrame, days: Selection
    ) -> DataFrame:
        checkpoint_table.seed(inputs.read("orders_checkpoint"))
        new_orders = filter_unprocessed_orders(
            orders, days.apply(checkpoint_table.read())
        )
        new_orders = materialize(
            new_orders.select(*CHECKPOINT_KEY, *ORDER_KEY, "marketplace_id")
        )
        facts = checkpoint(order_asin_facts(new_orders, lines)).withColumn(
            "ingested_at", load_timestamp
        )
        appended_facts = warehouse.table("order_asin_facts").append_missing(
            facts, [*CHECKPOINT_KEY, "asin"]
        )
        region = api_region("scope").alias("region")
        checkpoint_table.append(
            new_orders.select(
                *CHECKPOINT_KEY, region, load_timestamp.alias("processed_at")
            )
        )
        return appended_facts

    def load_from_all_files() -> DataFrame:
        feed, lines = orders_near(index.feed, index.lines, selection)
        return load_new_orders(select_current_orders(feed), lines, selection)

    with temporary_steps():
        if index.folder.holds(_PROGRESS_FILE):
            index.catch_up()
            newly_indexed_orders = index.orders_indexed_after(
                index.folder.read_bytes(_PROGRESS_FILE).decode()
            )
            feed, lines = index.rows_of(newly_indexed_orders)
            orders = materialize(select_current_orders(feed))
            appended_facts = load_new_orders(
                orders, lines, Selection(days=collect_snapshot_dates(orders))
            )
        elif selection == ALL_PARTITIONS:
            appended_facts, _ = run_concurrently(
                warehouse.spark, [load_from_all_files, index.catch_up]
            )
        else:
            appended_facts = load_from_all_files()
    if selection == ALL_PARTITIONS:
        index.folder.write_bytes(
            _PROGRESS_FILE, max(index.loads(), default="").encode()
        )
    return appended_facts
