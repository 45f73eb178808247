"""Parse landed API responses into typed pages and records.

Bodies are parsed in the scan stage, before redelivered responses are deduplicated, so only the
fields a job uses are shuffled. A page is *usable* if its status is 2xx and its entire body is a
single JSON object. Other pages are kept without records because they determine a run's status.

Each page has typed ``records`` and a separate ``raw_records`` column with their JSON.
Catalyst prunes the latter whenever it is not written out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.functions.http import is_success
from marketledger.functions.json_values import (
    field,
    has_field,
    exceeds_max_depth,
    object_keys,
    quantity,
    with_payload,
)
from marketledger.functions.orders import (
    has_order_key,
    is_canceled,
    net_units,
    order_flags,
)
from marketledger.functions.reuse import built_once
from marketledger.functions.text import or_empty
from marketledger.sources.schemas import RESPONSE_KEY

# The payload field containing each endpoint's records.
RECORD_FIELD_BY_ENDPOINT = {
    "orders": "Orders",
    "order_items": "OrderItems",
    "fba": "inventorySummaries",
    "awd": "listingInventory",
}
SALES_ENDPOINTS = ("orders", "order_items")
STOCK_ENDPOINTS = ("fba", "awd")

# The fields read from each record type. Quantities may arrive as numbers or strings.
ORDER_SCHEMA = """struct<
    AmazonOrderId: string, MarketplaceId: string, OrderStatus: string, SalesChannel: string>"""
ITEM_SCHEMA = """struct<
    ASIN: string, SellerSKU: string, QuantityOrdered: variant, QuantityCancelled: variant>"""
FBA_SCHEMA = """struct<asin: string, inventoryDetails: struct<
    fulfillableQuantity: variant, inboundWorkingQuantity: variant,
    inboundShippedQuantity: variant, inboundReceivingQuantity: variant,
    reservedQuantity: struct<
        totalReservedQuantity: variant, pendingCustomerOrderQuantity: variant>>>"""
AWD_SCHEMA = "struct<asin: string, availableQuantity: variant>"

# About 50 MB of run IDs in memory.
MAX_BROADCAST_RUNS = 500_000

_ORDER_COLUMNS = """struct<
    amazon_order_id: string, marketplace_id: string, order_status: string, sales_channel: string>"""


def prefilter_by_runs(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter responses to ``runs`` before parsing, if the run IDs are few enough to broadcast.

    Above that limit, the join would shuffle entire bodies, so all responses are returned and
    :func:`filter_by_runs` drops the unmatched ones after parsing.
    """
    run_ids = runs.select("run_id")
    if run_ids.count() > MAX_BROADCAST_RUNS:
        return responses
    return responses.join(F.broadcast(run_ids), "run_id", "left_semi")


def filter_by_runs(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the pages whose ``run_id`` is in ``runs``."""
    return pages.join(runs.select("run_id"), "run_id", "left_semi")


def decode(responses: DataFrame) -> DataFrame:
    """Add ``usable`` and, for usable pages, the unwrapped ``payload`` and its ``wrap_depth``."""
    return with_payload(responses, F.when(is_success("http_status"), F.col("body")))


def drop_copies(responses: DataFrame) -> DataFrame:
    """Deduplicate redelivered responses by response key."""
    return responses.dropDuplicates(RESPONSE_KEY)


def records(endpoint: str, schema: str = "variant") -> Column:
    """Extract the records from a decoded ``endpoint`` page, defaulting to an empty array."""
    record_array = field(
        "payload", f"$.{RECORD_FIELD_BY_ENDPOINT[endpoint]}", f"array<{schema}>"
    )
    return F.coalesce(record_array, F.array())


def raw_records(endpoint: str) -> Column:
    """Serialize each element of :func:`records` to JSON, preserving all fields."""
    return F.transform(records(endpoint), lambda record: F.to_json(record))


@built_once
def next_token() -> Column:
    """Extract a decoded page's pagination token; empty on the last page."""
    return or_empty(
        F.when(
            F.col("endpoint").isin(*STOCK_ENDPOINTS),
            field("payload", "$.nextToken", "string"),
        ).otherwise(field("payload", "$.NextToken", "string"))
    )


def order_pages(responses: DataFrame) -> DataFrame:
    """Return one row per page of each run's order listing."""
    return _parse_distinct_pages(responses, ["orders"], *_order_page_columns())


def get_country_pages(responses: DataFrame) -> DataFrame:
    """Return the first page of each per-country order listing, requested by debug runs."""
    first_pages = responses.filter("page_no = 1")
    return _parse_distinct_pages(
        first_pages, ["orders_by_country"], *_order_page_columns()
    )


def item_pages(responses: DataFrame) -> DataFrame:
    """Return one row per page of order lines, with total net ``units`` and any error code.

    ``fault`` is null for a valid page. A null or empty list of lines is valid.
    """
    return _parse_distinct_pages(responses, ["order_items"], *_item_page_columns())


def stock_pages(responses: DataFrame) -> DataFrame:
    """Return one row per FBA or AWD stock page, with entries normalized to a common schema.

    A stock level is null if any of its source quantities cannot be parsed.
    ``has_bad_quantity`` flags pages that contain such an entry.
    """
    return _parse_distinct_pages(responses, STOCK_ENDPOINTS, *_stock_page_columns())


def clear_raw_json(pages: DataFrame) -> DataFrame:
    """Set ``raw_records`` to null before writing out pages for jobs that do not store raw JSON."""
    return pages.withColumn("raw_records", F.lit(None).cast("array<string>"))


def listed_orders(pages: DataFrame) -> DataFrame:
    """Return one row per occurrence of an order in a listing, dropping those missing either key.

    ``seq`` orders a run's occurrences by page and position.
    """
    return (
        _explode_records(pages, "order_pos", "run_id", "page_no")
        .filter(has_order_key())
        .withColumns(
            {
                **order_flags(),
                "order_status": or_empty("order_status"),
                "seq": F.shiftleft(F.col("page_no").cast("bigint"), 32)
                + F.col("order_pos"),
            }
        )
    )


def explode_order_lines(pages: DataFrame) -> DataFrame:
    """Return one row per order line, with net ``units``. The order ID is the request key."""
    lines = _explode_records(
        pages,
        "item_pos",
        "run_id",
        "request_key AS amazon_order_id",
        "page_no AS item_page_no",
    )
    return lines.withColumn(
        "units", net_units("quantity_ordered", "quantity_cancelled")
    )


def stock_entries(pages: DataFrame) -> DataFrame:
    """Return one row per stock entry. The inventory pool is the request key."""
    return _explode_records(
        pages, "entry_pos", "run_id", "endpoint", "request_key AS inv_pool", "page_no"
    )


def _parse_distinct_pages(
    responses: DataFrame,
    endpoints: Sequence[str],
    typed_records: Column,
    extra_columns: list[Column],
) -> DataFrame:
    pages = decode(responses.filter(F.col("endpoint").isin(*endpoints)))
    typed_pages = pages.withColumn("records", typed_records)
    return drop_copies(typed_pages.select(*_common_page_columns(), *extra_columns))


def _explode_records(
    pages: DataFrame, position_column: str, *page_columns: str
) -> DataFrame:
    return pages.selectExpr("*", "posexplode(records) AS (place, record)").selectExpr(
        *page_columns,
        f"place + 1 AS {position_column}",
        "record.*",
        "get(raw_records, place) AS raw_json_str",
    )


@built_once
def _common_page_columns() -> list[Column]:
    return [
        *map(
            F.col, [*RESPONSE_KEY, "snapshot_date", "http_status", "usable", "records"]
        ),
        F.size("records").alias("record_count"),
        F.when(~is_success("http_status"), F.col("body")).alias("error_body"),
        (
            ~F.col("usable") & is_success("http_status") & exceeds_max_depth("body")
        ).alias("too_deep"),
    ]


@built_once
def _order_page_columns() -> tuple[Column, list[Column]]:
    canceled_orders = F.filter("records", lambda order: is_canceled(order.order_status))
    return records("orders", ORDER_SCHEMA).cast(f"array<{_ORDER_COLUMNS}>"), [
        raw_records("orders").alias("raw_records"),
        F.size(canceled_orders).alias("canceled_count"),
        (next_token() != "").alias("has_next_token"),
        F.col("request_id"),
        object_keys("payload").alias("payload_keys"),
    ]


@built_once
def _item_page_columns() -> tuple[Column, list[Column]]:
    def add_units(acc: Column, line: Column) -> Column:
        return acc + net_units(line.quantity_ordered, line.quantity_cancelled)

    items_key_missing = (F.size("records") == 0) & ~has_field("payload", "$.OrderItems")
    error_code = (
        F.when(~is_success("http_status"), "http_error")
        .when(~F.col("usable") & exceeds_max_depth("body"), "nested_too_deep")
        .when(~F.col("usable"), "not_json_object")
        .when(items_key_missing, "items_key_missing")
        .when(
            F.exists("records", lambda line: line.quantity_ordered.isNull()),
            "bad_quantity",
        )
    )
    return F.transform(records("order_items", ITEM_SCHEMA), _parse_order_line), [
        raw_records("order_items").alias("raw_records"),
        F.aggregate("records", F.lit(0).cast("bigint"), add_units).alias("units"),
        error_code.alias("fault"),
        object_keys("payload").alias("payload_keys"),
    ]


@built_once
def _stock_page_columns() -> tuple[Column, list[Column]]:
    is_fba = F.col("endpoint") == "fba"

    def has_invalid_quantity(entry: Column) -> Column:
        reserved_is_null = (
            entry.qty_reserved_total.isNull()
            | entry.qty_reserved_customer_orders.isNull()
        )
        return (
            entry.qty_available.isNull()
            | entry.qty_inbound.isNull()
            | (is_fba & reserved_is_null)
        )

    entries = F.when(
        is_fba, F.transform(records("fba", FBA_SCHEMA), _parse_fba_entry)
    ).otherwise(F.transform(records("awd", AWD_SCHEMA), _parse_awd_entry))
    raw_entries = F.when(is_fba, raw_records("fba")).otherwise(raw_records("awd"))
    return entries, [
        raw_entries.alias("raw_records"),
        F.exists("records", has_invalid_quantity).alias("has_bad_quantity"),
    ]


def _parse_order_line(item: Column) -> Column:
    return F.struct(
        item.ASIN.alias("asin"),
        item.SellerSKU.alias("seller_sku"),
        quantity(item.QuantityOrdered).alias("quantity_ordered"),
        quantity(item.QuantityCancelled).alias("quantity_cancelled"),
    )


def _parse_fba_entry(summary: Column) -> Column:
    details = summary.inventoryDetails
    reserved = details.reservedQuantity
    inbound = (
        quantity(details.inboundWorkingQuantity)
        + quantity(details.inboundShippedQuantity)
        + quantity(details.inboundReceivingQuantity)
    )
    return F.struct(
        summary.asin.alias("asin"),
        quantity(details.fulfillableQuantity).alias("qty_available"),
        inbound.alias("qty_inbound"),
        quantity(reserved.totalReservedQuantity).alias("qty_reserved_total"),
        quantity(reserved.pendingCustomerOrderQuantity).alias(
            "qty_reserved_customer_orders"
        ),
    )


def _parse_awd_entry(listing: Column) -> Column:
    # AWD (bulk warehousing) reports neither inbound nor reserved stock.
    return F.struct(
        listing.asin.alias("asin"),
        quantity(listing.availableQuantity).alias("qty_available"),
        F.lit(0).cast("bigint").alias("qty_inbound"),
        F.lit(None).cast("bigint").alias("qty_reserved_total"),
        F.lit(None).cast("bigint").alias("qty_reserved_customer_orders"),
    )
