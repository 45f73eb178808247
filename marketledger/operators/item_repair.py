"""Backfill columns that were added to the item table's schema after legacy rows were written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.functions.json_values import quantity, with_parsed_object
from marketledger.operators.skew import lookup
from marketledger.operators.versions import newest_row
from marketledger.sources.responses import ITEM_SCHEMA
from marketledger.sources.schemas import VERSION_KEY

_ORDER_KEY = ["seller_id", "amazon_order_id"]
_MARKETPLACE_COLUMNS = ["marketplace_id", "country"]


def backfill_legacy_rows(items: DataFrame) -> DataFrame:
    """Return the rows that lack a ``marketplace_id``, with all four added columns recomputed.

    SKU and quantity are parsed from the row's raw JSON. Marketplace and country are not in the
    JSON, so they come from the same order's latest row that has both, or are null if none exists.
    """
    order_marketplaces = newest_row(
        items.dropna(subset=_MARKETPLACE_COLUMNS),
        _ORDER_KEY,
        [*VERSION_KEY, *_MARKETPLACE_COLUMNS],
    )
    legacy_rows = items.filter("marketplace_id IS NULL").drop(*_MARKETPLACE_COLUMNS)
    record = F.col("record")
    parsed = with_parsed_object(legacy_rows, "record", "raw_json_str", ITEM_SCHEMA)
    json_columns = {
        "seller_sku": record.SellerSKU,
        "quantity_ordered": F.when(
            record.isNotNull(), quantity(record.QuantityOrdered)
        ),
    }
    backfilled = lookup(
        parsed.withColumns(json_columns),
        order_marketplaces.select(*_ORDER_KEY, *_MARKETPLACE_COLUMNS),
        _ORDER_KEY,
        "left",
    )
    return backfilled.select(*items.columns)
