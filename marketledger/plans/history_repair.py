"""Repair the stored sales history where possible without refetching source data."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.operators.history_repair import (
    build_repair_report,
    get_restored_totals,
    without_copies,
    without_repeated_writes,
)
from marketledger.plans.validation import SalesHistory, failed_checks, validate_history
from marketledger.plans.warehouse import Warehouse
from marketledger.session import materialize, run_concurrently, temporary_steps
from marketledger.sources.marketplaces import Marketplaces

REPAIRED_HISTORY_NAME = "repaired_history"


@dataclass(frozen=True)
class RepairedHistory:
    """The latest published edition of the repaired history.

    ``runs`` describes the repairs to each run, ``removed_rows`` contains every removed row with its
    ``table_name``, and ``findings`` lists the days that still have ``failed_checks`` after repair.
    """

    history: SalesHistory
    runs: DataFrame
    removed_rows: DataFrame
    findings: DataFrame

    @classmethod
    def of(cls, warehouse: Warehouse) -> RepairedHistory:
        """Load the output of the last completed repair from the warehouse."""
        edition = warehouse.edition(REPAIRED_HISTORY_NAME)
        reports = [
            edition.table(name).read() for name in ("runs", "removed_rows", "findings")
        ]
        return cls(SalesHistory.of_copies(edition), *reports)


def repair_history(
    history: SalesHistory, marketplaces: Marketplaces, warehouse: Warehouse
) -> RepairedHistory:
    """Write a deduplicated copy of the history with missing EU totals restored, and validate it.

    The source history is not modified, and superseded runs are copied too. Tables and reports are
    published atomically as one edition, so an interruption neither loses nor duplicates data.
    The repair is idempotent.
    """
    with warehouse.new_edition(REPAIRED_HISTORY_NAME) as edition, temporary_steps():
        dedup_tasks = [
            partial(without_copies, history.daily_agg),
            partial(without_copies, history.asin_daily),
            partial(without_repeated_writes, history.items),
        ]
        names = ["daily_agg_history", "asin_daily_history", "order_items_history"]
        deduped = dict(zip(names, run_concurrently(warehouse.spark, dedup_tasks)))
        report = materialize(build_repair_report(*deduped.values(), marketplaces))

        tables = {name: result.kept for name, result in deduped.items()}
        tables[names[0]] = _union_by_name(
            [tables[names[0]], get_restored_totals(report)]
        )
        tables["removed_rows"] = _union_by_name(
            [
                result.removed.withColumn("table_name", F.lit(name))
                for name, result in deduped.items()
            ]
        )
        tables["runs"] = report.drop("shared")
        append_tasks = [
            partial(edition.table(name).append, rows) for name, rows in tables.items()
        ]
        run_concurrently(warehouse.spark, append_tasks)

        checks = validate_history(SalesHistory.of_copies(edition))
        findings = checks.withColumn("failed_checks", failed_checks())
        edition.table("findings").append(findings.filter("size(failed_checks) > 0"))
    return RepairedHistory.of(warehouse)


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
