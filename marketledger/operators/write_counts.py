"""Per-table inserted and rejected row counts for sales runs, and the resulting run status."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.functions.scopes import is_total_row
from marketledger.operators.admission import SchemaValidationResult
from marketledger.operators.run_status import STATUS_INSERT_FAILED
from marketledger.sources.schemas import WRITES_TYPE

# Reports depend on this table, so a single rejected row fails the run.
STRICT_TABLE = "orders_daily_agg"

# Reuse the row counts in the run totals to avoid counting the two large tables.
_ROW_COUNT_COLUMNS = {
    "orders_raw": "parsed_orders_len",
    "order_items_raw": "items_rows_count",
}


def with_write_reports(
    statuses: DataFrame,
    runs_to_write: DataFrame,
    validations: Mapping[str, SchemaValidationResult],
) -> DataFrame:
    """Add ``writes``, a per-table write report for ``runs_to_write`` and null for other runs.

    Also adds ``stored_rows``, with only the number of rows each table now holds for the run.
    """

    def tag_rows(
        rows: DataFrame, tag: str, total_rejected: Column | bool = False
    ) -> DataFrame:
        return rows.select(
            "run_id", F.lit(tag).alias("mark"), F.lit(total_rejected).alias("lost")
        )

    tagged_dfs = [tag_rows(runs_to_write, "due")]
    for name, validation in validations.items():
        if name not in _ROW_COUNT_COLUMNS:
            tagged_dfs.append(tag_rows(validation.accepted, f"{name}_accepted"))
        if validation.rejected is not None:
            total_rejected = is_total_row() if name == STRICT_TABLE else False
            tagged_dfs.append(
                tag_rows(validation.rejected, f"{name}_failed", total_rejected)
            )
    tags = [
        f"{name}_{outcome}"
        for name in validations
        for outcome in ("accepted", "failed")
    ]
    count_exprs = [F.expr(f"count_if(mark = '{tag}') AS {tag}") for tag in tags]
    run_counts = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("run_id")
        .agg(F.bool_or("lost").alias("lost_total"), *count_exprs)
    )

    def build_report(name: str, dropped_fields: list[str]) -> Column:
        rows_built = F.expr(
            _ROW_COUNT_COLUMNS.get(name, f"{name}_accepted + {name}_failed")
        )
        failed = F.col(f"{name}_failed")
        dropped = F.when(rows_built > 0, F.lit(dropped_fields))
        return F.struct(
            rows_built.alias("rows_built"),
            F.when(F.col("ok"), rows_built - failed).otherwise(0).alias("inserted"),
            failed.alias("failed"),
            dropped.otherwise(F.array()).cast("array<string>").alias("dropped_fields"),
            (F.col("lost_total") & F.lit(name == STRICT_TABLE)).alias("eu_all_failed"),
        )

    reports = [
        build_report(name, result.dropped_columns)
        for name, result in validations.items()
    ]
    writes = F.map_from_arrays(F.lit(list(validations)), F.array(*reports))
    return (
        statuses.join(run_counts, "run_id", "left")
        .select(
            *statuses.columns, F.when(F.isnotnull("lost_total"), writes).alias("writes")
        )
        .withColumn(
            "stored_rows",
            F.expr("transform_values(writes, (_, write) -> write.inserted)"),
        )
        .withColumn("stored_rows", F.coalesce("stored_rows", F.create_map()))
    )


def with_null_write_reports(statuses: DataFrame) -> DataFrame:
    """Add a null ``writes`` column for runs with no write attempted."""
    return statuses.withColumn("writes", F.lit(None).cast(WRITES_TYPE))


def dropped_columns() -> Column:
    """Extract a stored run's dropped columns from ``writes`` as sorted ``table.column`` names."""
    qualify = "entry -> transform(entry.value.dropped_fields, field -> entry.key || '.' || field)"
    all_dropped = F.sort_array(
        F.flatten(F.expr(f"transform(map_entries(writes), {qualify})"))
    )
    return F.coalesce(F.when(F.col("ok"), all_dropped), F.array())


def fail_runs_with_rejects(statuses: DataFrame, rejected: DataFrame) -> DataFrame:
    """Mark a run as failed if the strict table ``rejected`` any of its rows."""
    total_rejected_note = F.when(
        F.bool_or(is_total_row()), "the EU total is among them"
    )
    summary = F.format_string(f"{STRICT_TABLE} refused %d rows", F.count("*"))
    run_errors = rejected.groupBy("run_id").agg(
        F.concat_ws("; ", summary, total_rejected_note, F.min("reject_reason")).alias(
            "refusal"
        )
    )
    has_rejects = F.isnotnull("refusal")
    status_updates = {
        "ok": F.col("ok") & ~has_rejects,
        "stage": F.when(has_rejects, "bq_insert").otherwise(F.col("stage")),
        "status": F.when(has_rejects, STATUS_INSERT_FAILED).otherwise(F.col("status")),
        "error": F.coalesce("refusal", "error"),
    }
    return (
        statuses.join(run_errors, "run_id", "left")
        .withColumns(status_updates)
        .drop("refusal")
    )
