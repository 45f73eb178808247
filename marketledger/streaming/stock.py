"""Detect sold-out and restocked events in a stream of stock snapshots."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.operators.stock import (
    POOL_KEY,
    STOCK_KEY,
    aggregate_daily_stock,
    stock_transitions,
    with_previous_observation,
)
from marketledger.operators.versions import newest_row
from marketledger.plans.warehouse import Warehouse
from marketledger.session import checkpoint, run_concurrently
from marketledger.sources.inputs import Selection, collect_snapshot_dates
from marketledger.sources.schemas import VERSION_KEY
from marketledger.sources.versioned_tables import BatchLog, KeyedTable
from marketledger.streaming.runner import run_stream

_DAY_KEY = [*STOCK_KEY, "snapshot_date"]
_OBSERVATION_COLUMNS = [*_DAY_KEY, "qty_available"]


def maintain_stock_transitions(
    stock_history: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> DataFrame:
    """Update ``stock_transitions`` from a stream of stock entries and return the table.

    A newer run replaces a pool's entire daily snapshot, including products it no longer lists,
    and a late-arriving day can change the following event. Each batch therefore recomputes the
    affected pools from its earliest date onward. Earlier partitions are never read: each stored
    observation carries the previous date and quantity, and a separate table holds the latest
    observation per product.
    """
    entries = stock_history.select(*_OBSERVATION_COLUMNS, *VERSION_KEY, "qty_inbound")
    spark, name = warehouse.spark, "stock_transitions"
    log = BatchLog(spark, warehouse.path("stock_entries"), entries.schema, by_day=True)
    empty_df = with_previous_observation(aggregate_daily_stock(log.read(before=0)))

    def make_table(
        table_name: str, df: DataFrame, key_columns: list[str]
    ) -> KeyedTable:
        return KeyedTable(
            spark,
            warehouse.path(table_name),
            df.schema,
            key_columns,
            by_day=key_columns == _DAY_KEY,
        )

    observations_table = make_table("stock_observations", empty_df, _DAY_KEY)
    latest_table = make_table(
        "last_stock_observations", empty_df.select(*_OBSERVATION_COLUMNS), STOCK_KEY
    )
    events_table = make_table(name, stock_transitions(empty_df), _DAY_KEY)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        log.commit(batch_df, batch_id)
        batch_dates = collect_snapshot_dates(batch_df)
        pools = batch_df.select(*POOL_KEY)
        partition_filter = (
            Selection(first_day=batch_dates[0]) if batch_dates else Selection(days=[])
        )
        existing_df = checkpoint(
            observations_table.read(pools, batch_id, partition_filter)
        )
        existing_latest_df = latest_table.read(pools, batch_id)

        snapshot_date = F.col("snapshot_date")
        previous_df = existing_df.select(*STOCK_KEY, "previous_date", "previous_qty")
        baseline_df = existing_latest_df.union(previous_df).filter(
            snapshot_date < F.lit(partition_filter.first_day)
        )
        unchanged_df = existing_df.filter(~snapshot_date.isin(batch_dates)).select(
            *_OBSERVATION_COLUMNS
        )
        recomputed_df = aggregate_daily_stock(
            log.read(pools, days=Selection(days=batch_dates))
        ).select(*_OBSERVATION_COLUMNS)
        with_previous_df = checkpoint(
            with_previous_observation(
                baseline_df.union(unchanged_df).union(recomputed_df)
            )
        )

        updated_df = partition_filter.apply(with_previous_df)
        changes = [
            (observations_table, existing_df, updated_df),
            (
                latest_table,
                existing_latest_df,
                newest_row(with_previous_df, STOCK_KEY, ["snapshot_date"]),
            ),
            (
                events_table,
                stock_transitions(existing_df),
                stock_transitions(updated_df),
            ),
        ]
        run_concurrently(
            spark, [partial(_replace, *change, batch_id) for change in changes]
        )

    run_stream(
        entries,
        warehouse,
        name,
        write_batch,
        trigger_interval,
        tables=[log, observations_table, latest_table, events_table],
    )
    return events_table.read()


def _replace(table: KeyedTable, old: DataFrame, new: DataFrame, version: int) -> None:
    """Replace stored rows ``old`` with ``new``: upsert changed rows and delete missing keys."""
    upserts_df = new.select(*old.columns).subtract(old)
    table.commit(upserts_df, version, deleted=old.join(new, table.key, "left_anti"))
