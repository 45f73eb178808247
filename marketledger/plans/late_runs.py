"""Reprocess stored sales and inventory runs that have late-arriving response pages."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.functions.numbers import total
from marketledger.functions.scopes import AWD_POOL, is_total_row
from marketledger.operators.digests import multiset_digest
from marketledger.plans.daily_sales import run_daily_sales
from marketledger.plans.inventory_snapshots import (
    InventoryStore,
    run_inventory_snapshots,
)
from marketledger.plans.run_store import RunStore
from marketledger.plans.sales_store import DAILY_AGG_TABLE, SalesStore
from marketledger.plans.warehouse import Warehouse
from marketledger.session import (
    checkpoint,
    materialize,
    small_broadcasts,
    temporary_steps,
)
from marketledger.sources.inputs import (
    ALL_PARTITIONS,
    Inputs,
    Selection,
    collect_snapshot_dates,
)
from marketledger.sources.responses import filter_by_runs
from marketledger.sources.revisions import Retention

# Maps each table to the report column that holds its row count per run.
_ROW_COUNTS = {
    "orders_raw": "order_rows",
    "order_items_raw": "item_rows",
    "orders_daily_agg": "agg_rows",
    "sales_asin_daily": "asin_rows",
}
_SOLD = ["orders_count", "units_sold"]


def complete_late_runs(
    inputs: Inputs,
    warehouse: Warehouse,
    selection: Selection = ALL_PARTITIONS,
    retention: Retention = Retention(max_replaced_share=0),
) -> DataFrame:
    """Rerun the daily sales job and compare table snapshots to report how each run changed.

    Returns one row per selected run, excluding dry runs: its ``stage``, its ``action`` (``added``,
    ``replaced``, ``withdrawn`` or ``unchanged``), its stored row counts and sales metrics, and its
    JSON ``reply``. The default retention policy purges all replaced rows from the active files.
    """
    before = SalesStore(warehouse).pinned()
    report = run_daily_sales(
        inputs, warehouse, selection, replies=True, retention=retention
    )
    after = SalesStore(warehouse).pinned()
    return _build_action_report(
        report, _get_stored_metrics(after, selection), before, after, selection, "reply"
    )


def complete_late_inventory(
    inputs: Inputs,
    warehouse: Warehouse,
    selection: Selection = ALL_PARTITIONS,
    retention: Retention = Retention(max_replaced_share=0),
) -> DataFrame:
    """Rerun the inventory job and compare table snapshots to report how each run changed.

    Returns ``stage`` and ``action`` as :func:`complete_late_runs` does, along with each run's
    stored FBA and AWD row counts and available quantity.
    """
    before = InventoryStore(warehouse).pinned()
    report = run_inventory_snapshots(inputs, warehouse, selection, retention=retention)
    after = InventoryStore(warehouse).pinned()
    is_awd = F.col("inv_pool") == AWD_POOL
    stock_by_run = after.stock(selection).groupBy("run_id")
    stored_metrics = stock_by_run.agg(
        F.count_if(~is_awd).alias("fba_rows"),
        F.count_if(is_awd).alias("awd_rows"),
        total("qty_available").alias("qty_available"),
    )
    return _build_action_report(report, stored_metrics, before, after, selection)


def _build_action_report(
    report: DataFrame,
    stored_metrics: DataFrame,
    before: RunStore,
    after: RunStore,
    selection: Selection,
    *extra_columns: str,
) -> DataFrame:
    """Return each run's stage, action and stored metrics, plus ``extra_columns`` from the report."""
    with small_broadcasts(report.sparkSession), temporary_steps():
        state_columns = ["run_id", "snapshot_date", "responses", "dry", "stage"]
        revised_runs = after.runs(selection).join(
            before.runs(selection), state_columns, "left_anti"
        )
        total_rows = F.expr(
            "aggregate(map_values(stored_rows), 0L, (total, rows) -> total + rows)"
        )
        row_counts = revised_runs.select(
            "run_id", "snapshot_date", total_rows.alias("rows_after")
        ).join(
            before.runs(selection).select("run_id", total_rows.alias("rows_before")),
            "run_id",
            "left",
        )
        actions = _classify_run_changes(
            materialize(row_counts.fillna(0)), before, after
        )
        action_report = (
            report.filter("NOT dry")
            .select("run_id", "stage", *extra_columns)
            .join(actions, "run_id", "left")
            .join(stored_metrics, "run_id", "left")
            .fillna("unchanged", ["action"])
            .fillna(0)
        )
        metric_columns = stored_metrics.drop("run_id").columns
        return checkpoint(
            action_report.select(
                "run_id", "stage", "action", *metric_columns, *extra_columns
            )
        )


def _classify_run_changes(
    revised_runs: DataFrame, before: RunStore, after: RunStore
) -> DataFrame:
    """Return the action for revised runs whose rows changed, without scanning unrelated dates.

    Row counts per run are verified at commit time, so only runs with an unchanged count need a
    content comparison. These counts exclude appended rows, so if any exist, all revised runs are
    compared by content.
    """
    old_count = F.col("rows_before")
    new_count = F.col("rows_after")
    has_appended_rows = any(
        after.warehouse.table(name).has_files() for name in after.tables
    )
    needs_comparison = F.lit(has_appended_rows) | (
        (old_count == new_count) & (new_count > 0)
    )
    action = (
        F.when(old_count == 0, "added")
        .when(new_count == 0, "withdrawn")
        .otherwise("replaced")
    )
    count_actions = revised_runs.filter(
        ~needs_comparison & (old_count != new_count)
    ).select("run_id", action.alias("action"))
    runs_to_compare = revised_runs.filter(needs_comparison)
    if not (days := collect_snapshot_dates(runs_to_compare)):
        return count_actions
    return count_actions.union(
        _compare_run_digests(
            materialize(runs_to_compare), Selection(days=days), before, after
        )
    )


def _compare_run_digests(
    revised_runs: DataFrame, days: Selection, before: RunStore, after: RunStore
) -> DataFrame:
    """Compare row digests to determine each run's action, which is null if they match."""

    def compute_digests(store: RunStore, is_new: bool, table_name: str) -> DataFrame:
        df = store.read(table_name, days).drop("ingested_at")
        digest = F.struct(
            F.lit(table_name).alias("table"), multiset_digest(df.columns).alias("rows")
        )
        run_digests = (
            filter_by_runs(df, revised_runs)
            .groupBy("run_id")
            .agg(digest.alias("digest"))
        )
        return run_digests.withColumn("is_new", F.lit(is_new))

    versions = [(before, False), (after, True)]
    digest_dfs = [
        compute_digests(*version, name) for version in versions for name in after.tables
    ]
    old_digests, new_digests = (
        F.sort_array(F.collect_list(F.when(F.col("is_new") == is_new, F.col("digest"))))
        for _, is_new in versions
    )
    action = (
        F.when(F.size(old_digests) == 0, "added")
        .when(F.size(new_digests) == 0, "withdrawn")
        .when(old_digests != new_digests, "replaced")
    )
    return (
        reduce(DataFrame.union, digest_dfs)
        .groupBy("run_id")
        .agg(action.alias("action"))
    )


def _get_stored_metrics(store: SalesStore, selection: Selection) -> DataFrame:
    """Return each stored run's row count per table and its sales summed across countries.

    Run metadata already has the counts verified at commit time, so only appended rows are counted.
    """
    committed_counts = [
        F.col("stored_rows")[name].alias(count_column)
        for name, count_column in _ROW_COUNTS.items()
    ]
    country_sales = store.read(DAILY_AGG_TABLE, selection).filter(~is_total_row())
    metric_dfs = [
        store.runs(selection).select("run_id", *committed_counts),
        country_sales.select("run_id", *_SOLD),
    ]
    for name, count_column in _ROW_COUNTS.items():
        if (table := store.warehouse.table(name)).has_files():
            metric_dfs.append(
                selection.apply(table.appended()).select(
                    "run_id", F.lit(1).alias(count_column)
                )
            )

    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    sums = [total(metric).alias(metric) for metric in [*_ROW_COUNTS.values(), *_SOLD]]
    return combined_df.groupBy("run_id").agg(*sums)
