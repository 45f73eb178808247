"""Append queued JSON rows to an existing table, handling schema drift."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.operators.admission import (
    first_errors,
    validate_queue,
    build_strict_report,
    build_lenient_report,
)
from marketledger.plans.warehouse import Warehouse
from marketledger.session import checkpoint, run_concurrently
from marketledger.sources.tables import Table
from marketledger.sources.versioned_tables import BatchLog


def append_permissive(queue: DataFrame, warehouse: Warehouse, table: str) -> DataFrame:
    """Append queued rows, dropping fields not in the table schema, and return a per-run report."""
    return build_lenient_report(_append(queue, warehouse, table, strict=False))


def append_strict(queue: DataFrame, warehouse: Warehouse, table: str) -> DataFrame:
    """Append daily country rows with strict schema enforcement and return a per-run report.

    Each row is either appended in full or rejected. The report's ``first_errors`` column contains
    the run's first three rejection errors.
    """
    validated_df = _append(queue, warehouse, table, strict=True)
    return build_strict_report(validated_df).join(
        first_errors(validated_df), "run_id", "left"
    )


def _append(
    queue: DataFrame, warehouse: Warehouse, table: str, strict: bool
) -> DataFrame:
    """Idempotently append accepted rows to ``table`` and rejected rows to ``<table>_rejects``."""
    target = warehouse.table(table)
    validated_df = checkpoint(validate_queue(queue, target.existing_schema(), strict))
    accepted = validated_df.filter("reject_reason IS NULL").select("row_id", "row")
    rejected = validated_df.filter("reject_reason IS NOT NULL").select(
        *queue.columns, "reject_reason"
    )
    ledger = BatchLog(
        warehouse.spark, warehouse.path(f"{table}_ledger"), accepted.schema
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(_append_exactly_once, accepted, target, ledger),
            partial(
                warehouse.table(f"{table}_rejects").append_missing, rejected, ["row_id"]
            ),
        ],
    )
    return validated_df


def _append_exactly_once(accepted: DataFrame, target: Table, ledger: BatchLog) -> None:
    """Append each row exactly once per ``row_id`` to a table that has no ``row_id`` column.

    The ledger acts as a write-ahead log: it records the new rows along with any identical rows
    already in the target. This gives the expected final count of each row, so an interrupted
    append can be recovered.
    """
    version = ledger.next_version()
    if version:
        target.append_missing(ledger.written(version - 1).select("row.*"))
    new_rows = accepted.join(ledger.read(), "row_id", "left_anti")
    existing_rows = target.read().select(F.struct("*").alias("row"))
    matching_rows = existing_rows.join(new_rows.select("row"), "row", "left_semi")
    ledger.commit(
        new_rows.unionByName(matching_rows, allowMissingColumns=True), version
    )
    target.append_missing(ledger.written(version).select("row.*"))
