"""Streaming jobs that incrementally update daily sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.functions.scopes import is_country_row
from marketledger.operators.history import COUNTRY_KEY
from marketledger.operators.sales_runs import SalesRuns
from marketledger.operators.versions import newest_row
from marketledger.plans.daily_sales import store_sales_runs
from marketledger.plans.run_log import STORABLE_CONDITION
from marketledger.plans.sales_store import DAILY_AGG_TABLE, SalesStore
from marketledger.plans.warehouse import Warehouse
from marketledger.sources.responses import SALES_ENDPOINTS, item_pages, order_pages
from marketledger.sources.schemas import DAY_KEY, VERSION_KEY
from marketledger.sources.versioned_tables import KeyedTable
from marketledger.streaming.runner import run_stream
from marketledger.streaming.runs import RunRefresh


class DailyRefresh(RunRefresh):
    """Refresh the four daily sales tables and both latest-sales views as responses arrive."""

    name, job, store_type = "daily_refresh", "sales", SalesStore
    endpoints, parsers = SALES_ENDPOINTS, [order_pages, item_pages]

    def current_days(self) -> DataFrame:
        """Return the order count and units sold from each day's latest valid run."""
        latest_runs = newest_row(
            self.store.runs().filter(STORABLE_CONDITION), DAY_KEY, VERSION_KEY
        )
        return latest_runs.select(*DAY_KEY, "run_id", "orders_count", "units_sold")

    def _commit(self, store: SalesStore, runs: DataFrame, *pages: DataFrame) -> None:
        store_sales_runs(
            SalesRuns(runs, *pages).checkpointed(), self._marketplaces, store
        )

    def _after_commit(self) -> None:
        """Refresh the session's views if there is no dataset. Dataset views need no refresh."""
        if (
            not self._warehouse.dataset()
            and self._warehouse.table(DAILY_AGG_TABLE).schema()
        ):
            self.store.refresh_views()


def maintain_latest_country_sales(
    daily_agg: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> DataFrame:
    """Upsert into ``latest_country_sales`` from an append-only stream and return the table.

    A late-arriving version is counted in ``versions`` but never overwrites a newer one.
    """
    latest_version = F.max(F.struct(*VERSION_KEY, "orders_count", "units_sold"))
    latest_sales = (
        daily_agg.filter(is_country_row())
        .dropDuplicates(["run_id", "country_code"])
        .groupBy(*COUNTRY_KEY)
        .agg(latest_version.alias("newest"), F.count("*").alias("versions"))
        .selectExpr(
            *DAY_KEY,
            "country_code AS country",
            "marketplace_id",
            *[
                f"newest.{name}"
                for name in ("run_id", "ingested_at", "orders_count", "units_sold")
            ],
            "versions",
        )
    )
    name = "latest_country_sales"
    key_columns = [*DAY_KEY, "country", "marketplace_id"]
    table = KeyedTable(
        warehouse.spark, warehouse.path(name), latest_sales.schema, key_columns
    )
    run_stream(
        latest_sales, warehouse, name, table.commit, trigger_interval, "update", [table]
    )
    return table.read()
