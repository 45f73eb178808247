"""Builders for small test input tables. All sellers, orders, products and bodies are synthetic."""

from __future__ import annotations

import itertools
import json
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketledger.sources.inputs import Inputs
from marketledger.sources.marketplaces import Marketplace, Marketplaces
from marketledger.sources.schemas import INPUT_SCHEMAS

DAY = date(2026, 3, 10)

MARKETPLACE_SETTINGS = [
    Marketplace("M-DE", "EU", "DE", "Europe/Berlin", "DE"),
    Marketplace("M-FR", "EU", "FR", "Europe/Berlin", "DE"),
    Marketplace("M-IT", "EU", "IT", "Europe/Berlin", "DE"),
    Marketplace("M-UK", "UK", "UK", "Europe/London", "UK"),
    Marketplace("M-US", "NA", "US", "America/Los_Angeles", "US"),
]
MARKETPLACES = Marketplaces(MARKETPLACE_SETTINGS)

_sequence = itertools.count(1)


class InputFolder(Inputs):
    """Input tables populated by a test. Each call to :meth:`add` writes one new Parquet file."""

    def __init__(self, spark, folder):
        super().__init__(spark, folder)
        self.add("marketplaces", *[entry._asdict() for entry in MARKETPLACE_SETTINGS])

    def add(self, table, *rows):
        schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table]))
        assert {name for row in rows for name in row} <= set(schema.names)
        table_dir = Path(self.path(table))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            table_dir / f"{next(_sequence):06d}.parquet",
        )
        return self.read(table)


@contextmanager
def stopped_at(owner, method, when=lambda *args: True):
    """Patch a method to raise whenever ``when(*args)`` is true, and assert that it raises."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, inject_failure):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def day(offset):
    return DAY + timedelta(days=offset)


def on(offset):
    """Return a row override that sets ``snapshot_date`` to ``offset`` days after ``DAY``."""
    return {"snapshot_date": day(offset)}


def corrupt_day_partitions(warehouse, *offsets):
    """Temporarily corrupt the Parquet files in the partitions at the given day offsets."""
    patterns = [f"**/*={day(offset)}/**/*.parquet" for offset in offsets]
    return unreadable(
        [file for pattern in patterns for file in Path(warehouse.folder).glob(pattern)]
    )


@contextmanager
def unreadable(files):
    """Temporarily overwrite ``files`` with zeros so that reading any of them fails."""
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file in files:
        file.write_bytes(bytes(len(contents[file])))
    yield
    for file, content in contents.items():
        file.write_bytes(content)


def at(hours=12, **kwargs):
    """Return the timestamp at the given offset from 00:00 UTC on ``DAY``."""
    return datetime(DAY.year, DAY.month, DAY.day, tzinfo=UTC) + timedelta(
        hours=hours, **kwargs
    )


def account_row(**overrides):
    return {"seller_id": 1, "scope": "EU", "snapshot_date": DAY} | overrides


def run(run_id, job="sales", **overrides):
    flags = {"dry": False, "debug_items": False, "compact_reply": True}
    return account_row(run_id=run_id, job=job, started_at=at(25), **flags) | overrides


def response(
    run_id, endpoint, request_key, body, page_no=1, http_status=200, **overrides
):
    return {
        "run_id": run_id,
        "scope": "EU",
        "snapshot_date": DAY,
        "endpoint": endpoint,
        "request_key": request_key,
        "page_no": page_no,
        "http_status": http_status,
        "request_id": "request",
        "landed_at": at(26),
        "body": json.dumps(body) if isinstance(body, dict) else body,
    } | overrides


def order(
    order_id, marketplace="M-DE", status="Shipped", channel="Amazon.de", **fields
):
    return {
        "AmazonOrderId": order_id,
        "MarketplaceId": marketplace,
        "OrderStatus": status,
        "SalesChannel": channel,
    } | fields


def item(asin, ordered=1, cancelled=None):
    return {"ASIN": asin, "SellerSKU": "SKU", "QuantityOrdered": ordered} | (
        {} if cancelled is None else {"QuantityCancelled": cancelled}
    )


def orders_response(run_id, *orders, token=None, **overrides):
    body = {"payload": {"Orders": orders, "NextToken": token}}
    return response(run_id, "orders", "EU", body, **overrides)


def items(run_id, order_id, *lines, **overrides):
    return response(run_id, "order_items", order_id, {"OrderItems": lines}, **overrides)


def single_order_page(run_id, page_no=1, units=2, **overrides):
    """Build an orders page containing one order, and the response for its single line item."""
    order_id = f"O{page_no}"
    orders_page = orders_response(run_id, order(order_id), page_no=page_no, **overrides)
    return orders_page, items(run_id, order_id, item("P1", units), **overrides)


def failed_page(run_id):
    return response(run_id, "orders", "EU", None, page_no=99, http_status=503)


def sighting(order_id, status="Shipped", **overrides):
    return {
        "seq": next(_sequence),
        "seller_id": 1,
        "scope": "EU",
        "amazon_order_id": order_id,
        "marketplace_id": "M-DE",
        "order_status": status,
        "created_at": at(),
        "updated_at": at(),
        "received_at": at(),
    } | overrides


def line(order_id, asin, ordered=1, **overrides):
    return {
        "order_item_id": next(_sequence),
        "seller_id": 1,
        "amazon_order_id": order_id,
        "asin": asin,
        "quantity_ordered": ordered,
        "received_at": at(),
    } | overrides


def mark(order_id, **overrides):
    return account_row(order_id=order_id, processed_at=at(13)) | overrides


def country_row(run_id, hour, country="DE", units=1, **overrides):
    dimensions = {
        "country_code": country,
        "marketplace_id": "__ALL__" if country == "EU" else f"M-{country}",
    }
    metrics = {"orders_count": 1, "units_sold": units}
    return (
        account_row(run_id=run_id, ingested_at=at(hour), **dimensions, **metrics)
        | overrides
    )


def asin_row(run_id, hour, asin="P1", units=1, **overrides):
    dimensions = {"country": "DE", "marketplace_id": "M-DE", "asin": asin}
    metrics = {"orders_count": 1, "units_sold": units, "canceled_orders": 0}
    return (
        account_row(run_id=run_id, ingested_at=at(hour), **dimensions, **metrics)
        | overrides
    )


def item_row(run_id, hour, order_id="A", asin="P1", **overrides):
    dimensions = {
        "country": "DE",
        "marketplace_id": "M-DE",
        "amazon_order_id": order_id,
        "asin": asin,
    }
    item_fields = {"item_status": "Shipped", "raw_json_str": json.dumps(item(asin))}
    return (
        account_row(run_id=run_id, ingested_at=at(hour), **dimensions, **item_fields)
        | overrides
    )


def stock_row(run_id, offset, available, asin="P1", **overrides):
    return {
        "run_id": run_id,
        "seller_id": 1,
        "inv_pool": "DE",
        "snapshot_date": day(offset),
        "ingested_at": at(24 * offset),
        "asin": asin,
        "qty_available": available,
        "qty_inbound": 0,
    } | overrides


def api_call_row(call_id, route="daily", scope="EU", **overrides):
    flags = {"dry": False, "debug_items": False, "compact_reply": True}
    call_fields = {"call_id": call_id, "seller_id": 1, "route": route, "scope": scope}
    return call_fields | flags | {"called_at": at()} | overrides
