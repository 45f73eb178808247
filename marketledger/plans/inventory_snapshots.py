"""Inventory job: load landed API responses into two snapshot tables and record each run's status.

Products on a missing page appear out of stock, so any plan based on that snapshot over-orders.
A run is therefore rewritten atomically in both tables whenever new pages arrive.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketledger.operators.inventory import (
    build_awd_stock,
    build_fba_stock,
    compute_inventory_status,
    filter_requested_pages,
)
from marketledger.operators.sales_runs import get_registered_runs
from marketledger.plans.run_log import (
    STORABLE_CONDITION,
    RunLog,
    prune_responses_for_runs,
    with_response_counts,
)
from marketledger.plans.run_store import RunStore
from marketledger.plans.warehouse import Warehouse
from marketledger.session import materialize, run_concurrently, temporary_steps
from marketledger.sources.inputs import ALL_PARTITIONS, Inputs, Selection
from marketledger.sources.marketplaces import Marketplaces
from marketledger.sources.responses import STOCK_ENDPOINTS, filter_by_runs, stock_pages
from marketledger.sources.revisions import Retention, Revision
from marketledger.sources.schemas import DAY_KEY, INPUT_SCHEMAS, INVENTORY_TABLES

_FBA, _AWD = INVENTORY_TABLES
_NO_ROWS = "CAST(map() AS map<string, bigint>)"


class InventoryStore(RunStore):
    """A warehouse's inventory snapshot tables. Reads see the latest commit unless pinned."""

    tables = leading_tables = INVENTORY_TABLES

    def read(self, name: str, selection: Selection = ALL_PARTITIONS) -> DataFrame:
        """Read the selected rows of a table. Rows inherit the scope of the run that wrote them."""
        rows = super().read(name, replace(selection, scopes=None))
        return (
            rows
            if selection.scopes is None
            else filter_by_runs(rows, self.runs(selection))
        )

    def stock(self, selection: Selection = ALL_PARTITIONS) -> DataFrame:
        """Union both tables at the same commit into the history the stock operators expect."""
        store = self.pinned()
        fba, awd = (store.read(name, selection) for name in self.tables)
        history_schema = StructType.fromDDL(INPUT_SCHEMAS["stock_history"])
        return fba.unionByName(awd, allowMissingColumns=True).select(
            *history_schema.names
        )


def run_inventory_snapshots(
    inputs: Inputs,
    warehouse: Warehouse,
    selection: Selection = ALL_PARTITIONS,
    *,
    dry: bool = False,
    retention: Retention = Retention(),
) -> DataFrame:
    """Incrementally load the selected inventory runs and return a status report for each.

    The result matches a full load: every complete, non-dry run is stored in full. A run with new
    pages is replaced, or retracted if they invalidate it. Unchanged runs are not parsed, and a
    failed run does not block the others.

    ``inserted`` maps each table that received rows from the run to its row count. ``dry`` treats
    every run as a dry run and writes nothing.
    """
    runs = get_registered_runs(selection.apply(inputs.read("sync_runs")), "inventory")
    responses = inputs.responses_to_parse()
    store = InventoryStore(warehouse).pinned()
    is_incremental = bool(store.snapshot.parts) and not dry

    def parse_pages(pending: DataFrame) -> DataFrame:
        should_prune = is_incremental or selection != ALL_PARTITIONS
        return stock_pages(
            prune_responses_for_runs(responses, pending) if should_prune else responses
        )

    if dry:
        statuses = compute_inventory_status(
            runs.withColumn("dry", F.lit(True)), parse_pages(runs)
        )
        return _build_report(statuses.withColumn("stored_rows", F.expr(_NO_ROWS)))

    with temporary_steps():
        pending = runs
        if is_incremental:
            runs_with_counts = with_response_counts(
                runs, filter_requested_pages(runs, responses), STOCK_ENDPOINTS
            )
            pending = materialize(
                store.changed(runs_with_counts, selection).drop("responses")
            )
        if not (is_incremental and pending.isEmpty()):
            store_inventory_runs(
                pending, parse_pages(pending), inputs.marketplaces, store
            )
    store.tidy(retention)

    outcomes = InventoryStore(warehouse).runs(selection)
    report = _build_report(
        filter_by_runs(outcomes, runs) if is_incremental else outcomes
    )
    RunLog(warehouse.table("inventory_run_log")).record(report)
    return report


def store_inventory_runs(
    runs: DataFrame, pages: DataFrame, marketplaces: Marketplaces, store: InventoryStore
) -> None:
    """Commit the status and rows of every changed run in a single revision.

    ``pages`` is computed once. Call :meth:`InventoryStore.tidy` afterwards.
    """
    store, warehouse = store.pinned(), store.warehouse
    days = store.days_to_compare(runs)
    pages = materialize(filter_by_runs(pages, runs))
    statuses = materialize(store.changed(compute_inventory_status(runs, pages), days))
    if store.snapshot.parts and statuses.isEmpty():
        return
    runs_to_write = store.not_appended(statuses.filter(STORABLE_CONDITION), days)
    revision = Revision(store.snapshot)

    def write_table(name: str, rows: DataFrame) -> None:
        revision.write(name, warehouse.table(name).aligned(rows))

    tables = {
        _FBA: build_fba_stock(runs_to_write, pages, marketplaces),
        _AWD: build_awd_stock(runs_to_write, pages),
    }
    run_concurrently(
        warehouse.spark, [partial(write_table, *table) for table in tables.items()]
    )

    counts_expr = (
        f"map('{_FBA}', fba_rows_count, '{_AWD}', awd_rows_count) AS stored_rows"
    )
    entries = statuses.join(
        runs_to_write.selectExpr("run_id", counts_expr), "run_id", "left"
    )
    revision.commit(
        entries.withColumn("stored_rows", F.coalesce("stored_rows", F.expr(_NO_ROWS)))
    )


def read_stock_history(warehouse: Warehouse) -> DataFrame:
    """Read all snapshots currently in the warehouse as a single stock history."""
    return InventoryStore(warehouse).stock()


def _build_report(outcomes: DataFrame) -> DataFrame:
    inserted = F.map_filter("stored_rows", lambda _, row_count: row_count > 0)
    return outcomes.select(
        *["run_id", *DAY_KEY, "dry", "ok", "stage", "fba_rows_count", "awd_rows_count"],
        inserted.alias("inserted"),
        "responses",
    )
