"""Data access layer for the tables of one run type.

A batch job and its streaming counterpart write to the same revisions, because a late-arriving page
may still replace or withdraw a run. The writer that has processed more of a run's responses takes
precedence. Rows appended directly to the tables, such as backfilled history, are immutable.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.operators.skew import lookup
from marketledger.plans.warehouse import Warehouse
from marketledger.sources.inputs import (
    ALL_PARTITIONS,
    Selection,
    collect_snapshot_dates,
)
from marketledger.sources.revisions import Retention, RevisionedTable, Snapshot


class RunStore:
    """A group of warehouse ``tables``. Reads use the latest commit unless pinned to a snapshot.

    Every non-empty run has rows in at least one of the ``leading_tables``.
    """

    tables: ClassVar[Sequence[str]]
    leading_tables: ClassVar[Sequence[str]]

    def __init__(self, warehouse: Warehouse, at: Snapshot | None = None) -> None:
        self.warehouse, self._at = warehouse, at
        self._revisions = warehouse.revisions[self.tables[0]]

    @property
    def snapshot(self) -> Snapshot:
        """The snapshot used for reads."""
        return self._at or self._revisions.snapshot()

    def pinned(self) -> Self:
        """Return a store pinned to the current snapshot, for consistent reads across tables."""
        return type(self)(self.warehouse, self.snapshot)

    def read(self, name: str, selection: Selection = ALL_PARTITIONS) -> DataFrame:
        """Read the selected partitions of a table."""
        return self.warehouse.table(name).read(selection, self.snapshot)

    def runs(self, selection: Selection = ALL_PARTITIONS) -> DataFrame:
        """Return each selected run's current outcome and stored row count per table."""
        return self.snapshot.entries(selection).drop("revision")

    def days_to_compare(self, runs: DataFrame) -> Selection:
        """Return a filter for the partitions that may contain earlier versions of ``runs``.

        If the store is empty, ``runs`` is not evaluated.
        """
        is_empty = not (self.snapshot.parts or self._with_appended_rows())
        return (
            ALL_PARTITIONS if is_empty else Selection(days=collect_snapshot_dates(runs))
        )

    def changed(
        self, runs: DataFrame, selection: Selection, retry_condition: str = "false"
    ) -> DataFrame:
        """Return runs whose outcome may differ from the stored one, based on ``responses`` counts.

        Responses are append-only, so a run with a lower count is skipped. A run with the same count
        is reprocessed if its ``dry`` flag changed or ``retry_condition`` is true. That SQL
        predicate can reference the stored outcome as ``known``.
        """
        if not self.snapshot.parts:
            return runs
        stored_runs = self.runs(selection).select(
            "run_id", F.struct("*").alias("known")
        )
        should_retry = F.expr(f"dry != known.dry OR {retry_condition}")
        response_delta = F.col("responses") - F.col("known.responses")
        needs_processing = (
            response_delta.isNull()
            | (response_delta > 0)
            | ((response_delta == 0) & should_retry)
        )
        return (
            runs.join(stored_runs, "run_id", "left")
            .filter(needs_processing)
            .drop("known")
        )

    def not_appended(self, runs: DataFrame, selection: Selection) -> DataFrame:
        """Return the runs that have no directly appended rows in the selected partitions."""
        for table in self._with_appended_rows():
            appended_run_ids = (
                selection.apply(table.appended()).select("run_id").distinct()
            )
            runs = lookup(runs, appended_run_ids, ["run_id"], "left_anti")
        return runs

    def tidy(self, retention: Retention = Retention()) -> None:
        """Compact and vacuum the tables, retaining data still visible to this store's readers."""
        schemas = {name: self.warehouse.table(name).schema() for name in self.tables}
        self._revisions.tidy(self.snapshot, schemas, retention)

    def _with_appended_rows(self) -> list[RevisionedTable]:
        tables = map(self.warehouse.table, self.leading_tables)
        return [table for table in tables if table.has_files()]
