"""Response tracking and run outcome logging shared by the sales and inventory jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.sources.inputs import Selection, collect_snapshot_dates
from marketledger.sources.responses import filter_by_runs, prefilter_by_runs
from marketledger.sources.schemas import RESPONSE_KEY
from marketledger.sources.tables import Table

# Selects the runs whose rows should be written to the tables.
STORABLE_CONDITION = "ok AND NOT dry"


class RunLog:
    """Audit log of run outcomes, written after each run's rows are committed."""

    def __init__(self, table: Table) -> None:
        self._table = table

    def record(self, report: DataFrame) -> None:
        """Append run outcomes, skipping any outcome already logged for the same run."""
        if self._table.has_files():
            self._table.add_missing_columns(report.schema)
        outcome_columns = {"stage", "status", "dry", "responses"}.intersection(
            report.columns
        )
        self._table.append_missing(
            report, key=["run_id", "snapshot_date", *outcome_columns]
        )


def with_response_counts(
    runs: DataFrame, api_responses: DataFrame, endpoints: Sequence[str]
) -> DataFrame:
    """Add a ``responses`` column with each run's count of distinct pages from ``endpoints``.

    Responses are append-only, so a run with the same count is unchanged. Bodies are not read.
    """
    pages = api_responses.filter(F.col("endpoint").isin(*endpoints))
    counts = (
        filter_by_runs(pages.select(*RESPONSE_KEY), runs)
        .distinct()
        .groupBy("run_id")
        .agg(F.count("*").alias("responses"))
    )
    return runs.join(counts, "run_id", "left").fillna(0, ["responses"])


def prune_responses_for_runs(api_responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Prefilter responses to ``runs`` without shuffling bodies. Other runs' responses may remain.

    The relevant date partitions are found without reading bodies, and all others are pruned.
    """
    days = collect_snapshot_dates(
        filter_by_runs(api_responses.select("run_id", "snapshot_date"), runs)
    )
    return prefilter_by_runs(Selection(days=days).apply(api_responses), runs)
