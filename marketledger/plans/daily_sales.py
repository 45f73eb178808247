"""Daily sales job: load landed API responses into four tables and record each run's status."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketledger.functions.numbers import or_zero
from marketledger.operators.admission import SchemaValidationResult, enforce_schema
from marketledger.operators.paging import exceeds_caps
from marketledger.operators.replies import with_reply
from marketledger.operators.run_status import SUMMARY_COUNT_COLUMNS, compute_run_status
from marketledger.operators.sales_runs import SalesRuns
from marketledger.operators.sales_tables import build_tables
from marketledger.operators.write_counts import (
    STRICT_TABLE,
    dropped_columns,
    fail_runs_with_rejects,
    with_write_reports,
    with_null_write_reports,
)
from marketledger.plans.run_log import (
    STORABLE_CONDITION,
    RunLog,
    prune_responses_for_runs,
    with_response_counts,
)
from marketledger.plans.sales_store import SalesStore
from marketledger.plans.warehouse import Warehouse
from marketledger.session import (
    materialize,
    run_concurrently,
    small_broadcasts,
    temporary_steps,
)
from marketledger.sources.inputs import ALL_PARTITIONS, Inputs, Selection
from marketledger.sources.marketplaces import Marketplaces
from marketledger.sources.responses import SALES_ENDPOINTS, filter_by_runs
from marketledger.sources.revisions import Retention, Revision
from marketledger.sources.schemas import DAY_KEY

_REPORTED = [
    *["run_id", *DAY_KEY, "dry", "ok", "stage", "status", "error"],
    *[*SUMMARY_COUNT_COLUMNS, "exceeds_caps", "responses"],
]

# The JSON reply and the request options that control its verbosity.
REPLY_COLUMNS = ["debug_items", "compact_reply", "reply"]


def run_daily_sales(
    inputs: Inputs,
    warehouse: Warehouse,
    selection: Selection = ALL_PARTITIONS,
    *,
    dry: bool = False,
    annotate_debug_runs: bool = False,
    replies: bool = False,
    retention: Retention = Retention(),
) -> DataFrame:
    """Incrementally load the selected sales runs and return a status report for each.

    The result matches a full load: every complete, non-dry run is stored in full, and a run that
    ``exceeds_caps`` is only flagged. A run with new responses is replaced, or retracted if they
    invalidate it. Unchanged runs are not parsed, and a failed run does not block the others.

    ``dry`` treats every run as a dry run and writes nothing. ``replies`` also stores and reports
    each run's JSON ``reply``. See :func:`get_write_report` for per-table write counts.
    """
    runs = select_sales_runs(inputs, selection)
    responses = inputs.responses_to_parse()
    store = SalesStore(warehouse).pinned()
    is_incremental = bool(store.snapshot.parts) and not dry

    def parse_runs(
        pending: DataFrame,
    ) -> tuple[SalesRuns, Callable[[DataFrame], DataFrame] | None]:
        should_prune = is_incremental or selection != ALL_PARTITIONS
        run_responses = (
            prune_responses_for_runs(responses, pending) if should_prune else responses
        )
        sales = SalesRuns.decode(pending, run_responses).checkpointed(
            keep_raw_json=not dry
        )
        if replies:
            sales = sales.with_stored_totals()
        reply_kwargs = {
            "sales": sales,
            "api_responses": run_responses,
            "marketplaces": inputs.marketplaces,
        }
        return sales, partial(with_reply, **reply_kwargs) if replies else None

    with small_broadcasts(warehouse.spark), temporary_steps():
        if dry:
            sales, add_reply = parse_runs(runs.withColumn("dry", F.lit(True)))
            outcomes = with_null_write_reports(_compute_statuses(sales))
            report = _build_report(
                add_reply(outcomes) if replies else outcomes, replies
            )
            return materialize(report, outlive_block=True)
        pending = runs
        if is_incremental:
            runs_with_counts = with_response_counts(runs, responses, SALES_ENDPOINTS)
            pending = materialize(
                store.pending(runs_with_counts, selection, replies).drop("responses")
            )
        if not (is_incremental and pending.isEmpty()):
            sales, add_reply = parse_runs(pending)
            store_sales_runs(
                sales, inputs.marketplaces, store, annotate_debug_runs, add_reply
            )

    with small_broadcasts(warehouse.spark):
        store.tidy(retention)
        outcomes = SalesStore(warehouse).runs(selection)
        report = _build_report(
            filter_by_runs(outcomes, runs) if is_incremental else outcomes, replies
        )
        RunLog(warehouse.table("sales_run_log")).record(report.drop(*REPLY_COLUMNS))
    return report


def select_sales_runs(inputs: Inputs, selection: Selection) -> DataFrame:
    """Return the registered sales runs for the selected scopes and days."""
    return selection.apply(inputs.read("sync_runs").filter("job = 'sales'"))


def get_write_report(
    warehouse: Warehouse, selection: Selection = ALL_PARTITIONS
) -> DataFrame:
    """Return the latest write report per run and table.

    Each report has the built, inserted and rejected row counts and the dropped columns.
    """
    warehouse.table(STRICT_TABLE).existing_schema()
    writes = F.explode("writes").alias("table_name", "write")
    runs = SalesStore(warehouse).runs(selection).select("run_id", writes, "status")
    return runs.select("run_id", "table_name", "write.*", "status")


def store_sales_runs(
    sales: SalesRuns,
    marketplaces: Marketplaces,
    store: SalesStore,
    annotate_debug_runs: bool = False,
    add_reply: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Commit the status and rows of every changed run in a single revision.

    Each table is built once. Call :meth:`SalesStore.tidy` afterwards.
    """
    with small_broadcasts(sales.runs.sparkSession):
        _commit_changed_runs(sales, marketplaces, store, annotate_debug_runs, add_reply)


def _commit_changed_runs(
    sales: SalesRuns,
    marketplaces: Marketplaces,
    store: SalesStore,
    annotate_debug_runs: bool,
    add_reply: Callable[[DataFrame], DataFrame] | None,
) -> None:
    store, warehouse = store.pinned(), store.warehouse
    days = store.days_to_compare(sales.runs)

    def get_pending_statuses() -> DataFrame:
        return materialize(
            store.pending(_compute_statuses(sales), days, replies=bool(add_reply))
        )

    def prepare_tables() -> dict[str, tuple[DataFrame, StructType]]:
        outputs = build_tables(sales, marketplaces, annotate_debug_runs).items()
        return {
            name: (rows, warehouse.table(name).ensure(rows.schema))
            for name, rows in outputs
        }

    statuses, tables = run_concurrently(
        warehouse.spark, [get_pending_statuses, prepare_tables]
    )
    if store.snapshot.parts and statuses.isEmpty():
        return
    runs_to_write = store.not_appended(statuses.filter(STORABLE_CONDITION), days)
    validations = _enforce_target_schemas(tables, runs_to_write, warehouse)
    if (rejected := validations[STRICT_TABLE].rejected) is not None:
        statuses = materialize(fail_runs_with_rejects(statuses, rejected))

    revision = Revision(store.snapshot)

    def write_table(
        name: str, result: SchemaValidationResult
    ) -> tuple[str, SchemaValidationResult]:
        if rejected is not None:
            revision.write(name, filter_by_runs(result.accepted, statuses.filter("ok")))
            return name, result
        return name, replace(result, accepted=revision.write(name, result.accepted))

    write_tasks = [partial(write_table, *item) for item in validations.items()]
    entries = with_write_reports(
        statuses, runs_to_write, dict(run_concurrently(warehouse.spark, write_tasks))
    )
    revision.commit(add_reply(entries) if add_reply else entries)


def _compute_statuses(sales: SalesRuns) -> DataFrame:
    pages = sales.order_pages.select("run_id").union(sales.item_pages.select("run_id"))
    response_counts = pages.groupBy("run_id").agg(F.count("*").alias("responses"))
    statuses = compute_run_status(sales).join(response_counts, "run_id", "left")
    return statuses.withColumns(
        {"responses": or_zero("responses"), "exceeds_caps": exceeds_caps()}
    )


def _enforce_target_schemas(
    tables: dict[str, tuple[DataFrame, StructType]],
    runs_to_write: DataFrame,
    warehouse: Warehouse,
) -> dict[str, SchemaValidationResult]:
    """Enforce the target schemas on the rows of ``runs_to_write`` and quarantine rejected rows."""

    def validate_tables(
        table_dfs: list[DataFrame],
    ) -> dict[str, SchemaValidationResult]:
        return {
            name: enforce_schema(rows, schema, name == STRICT_TABLE)
            for (name, (_, schema)), rows in zip(tables.items(), table_dfs)
        }

    table_dfs = [filter_by_runs(rows, runs_to_write) for rows, _ in tables.values()]
    validations = validate_tables(table_dfs)
    if all(result.rejected is None for result in validations.values()):
        return validations

    # Materialize first, since splitting into accepted and rejected rows reads them several times.
    materialize_tasks = [partial(materialize, rows) for rows in table_dfs]
    validations = validate_tables(run_concurrently(warehouse.spark, materialize_tasks))
    rejected_dfs = [
        result.rejected.selectExpr(
            f"'{name}' AS target_table",
            "run_id",
            "reject_reason",
            "to_json(struct(* EXCEPT (reject_reason))) AS row_json",
        )
        for name, result in validations.items()
        if result.rejected is not None
    ]
    warehouse.table("rejected_sales_rows").append_missing(
        reduce(DataFrame.union, rejected_dfs)
    )
    return validations


def _build_report(outcomes: DataFrame, replies: bool) -> DataFrame:
    dropped = dropped_columns().alias("dropped_columns")
    return outcomes.select(*_REPORTED, dropped, *(REPLY_COLUMNS if replies else []))
