"""Streaming job that refreshes the inventory snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketledger.operators.inventory import aggregate_pool_totals
from marketledger.operators.versions import newest_row
from marketledger.plans.inventory_snapshots import InventoryStore, store_inventory_runs
from marketledger.sources.responses import STOCK_ENDPOINTS, stock_pages
from marketledger.sources.schemas import VERSION_KEY
from marketledger.streaming.runs import RunRefresh


class InventoryRefresh(RunRefresh):
    """Refreshes both inventory snapshot tables as stock responses arrive."""

    name, job, store_type = "inventory_refresh", "inventory", InventoryStore
    endpoints, parsers = STOCK_ENDPOINTS, [stock_pages]

    def current_pools(self) -> DataFrame:
        """Return totals per seller, pool and day from the latest successful, non-empty run."""
        pool_day_key = ["seller_id", "inv_pool", "snapshot_date"]
        return newest_row(
            aggregate_pool_totals(self.store.stock()), pool_day_key, VERSION_KEY
        ).drop("ingested_at")

    def _commit(
        self, store: InventoryStore, runs_df: DataFrame, *page_dfs: DataFrame
    ) -> None:
        store_inventory_runs(runs_df, *page_dfs, self._marketplaces, store)
