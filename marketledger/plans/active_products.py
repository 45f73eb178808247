"""Persisted daily sketches of products sold, for distinct count estimates over any date range."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketledger.operators.history import current_asin_sales
from marketledger.operators.sketches import estimate_active_asins, daily_asin_sketches
from marketledger.plans.warehouse import Warehouse
from marketledger.sources.inputs import ALL_PARTITIONS, Inputs, Selection
from marketledger.sources.versioned_tables import KeyedTable


def refresh_active_products(
    inputs: Inputs, warehouse: Warehouse, selection: Selection = ALL_PARTITIONS
) -> DataFrame:
    """Overwrite the selected days' sketches and return their daily and trailing-week estimates.

    Previously stored sketches cover the rest of each trailing week, so a daily refresh reads
    only one day of sales.
    """
    history = selection.apply(inputs.read("asin_daily_history"))
    sketches = daily_asin_sketches(current_asin_sales(history))
    path = warehouse.path("daily_asin_sketches")
    day_key = ["scope", "snapshot_date"]
    table = KeyedTable(
        warehouse.spark, path, sketches.schema, day_key, many_per_key=True
    )
    table.commit(sketches, deleted=selection.apply(table.read()))
    return selection.apply(estimate_active_asins(table.read()))
