"""Streaming job that monitors API health from incoming responses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketledger.operators.response_audit import compute_error_rates
from marketledger.plans.warehouse import Warehouse
from marketledger.sources.versioned_tables import KeyedTable
from marketledger.streaming.runner import run_stream


def maintain_error_rates(
    responses_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> DataFrame:
    """Maintain ``api_error_rates`` over one-hour sliding windows, never dropping late data."""
    rates_df = compute_error_rates(responses_df)
    name = "api_error_rates"
    key = ["window_start", "scope", "endpoint"]
    table = KeyedTable(warehouse.spark, warehouse.path(name), rates_df.schema, key)
    run_stream(
        rates_df, warehouse, name, table.commit, trigger_interval, "update", [table]
    )
    return table.read()
