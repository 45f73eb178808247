"""Data access layer for the four sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketledger.plans.run_store import RunStore
from marketledger.plans.views import create_country_view, create_total_view
from marketledger.sources.inputs import Selection
from marketledger.sources.schemas import SALES_TABLES

# Every stored run has rows in this table, and the views are built on it.
DAILY_AGG_TABLE = "orders_daily_agg"


class SalesStore(RunStore):
    """A warehouse's sales tables. Reads use the latest commit unless pinned to a snapshot."""

    tables, leading_tables = SALES_TABLES, [DAILY_AGG_TABLE]

    def pending(
        self, runs: DataFrame, selection: Selection, replies: bool = False
    ) -> DataFrame:
        """Return runs that changed or failed on insert, plus those with no reply if ``replies``."""
        missing_reply_clause = " OR known.reply IS NULL" if replies else ""
        return self.changed(
            runs, selection, f"known.stage = 'bq_insert'{missing_reply_clause}"
        )

    def refresh_views(self) -> None:
        """Recreate both latest-sales views as session-scoped views over the current data."""
        daily_agg = self.read(DAILY_AGG_TABLE)
        for create_view in (create_country_view, create_total_view):
            create_view(self.warehouse.spark, daily_agg)
