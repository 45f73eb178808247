"""Append-only ledgers of changes to sales and stock figures.

A late-arriving page replaces or retracts a run, and its previous rows are deleted. The tables
therefore cannot reproduce yesterday's report, and append-only consumers such as accounting cannot
stay in sync with them. A ledger solves both problems: each *posting* appends signed deltas against
all earlier postings, so summing the deltas up to a posting gives the figures at that point in time.

A posting reads only the days written since the previous one and needs no earlier table commits,
so it can run after every streaming micro-batch or just once a week.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketledger.functions.numbers import total
from marketledger.operators.corrections import compute_corrections, delta_of
from marketledger.operators.history import current_asin_sales, get_current_country_sales
from marketledger.operators.versions import newest_batch
from marketledger.plans.inventory_snapshots import InventoryStore
from marketledger.plans.run_store import RunStore
from marketledger.plans.sales_store import DAILY_AGG_TABLE, SalesStore
from marketledger.plans.warehouse import Warehouse
from marketledger.session import (
    materialize,
    create_empty_df,
    small_broadcasts,
    temporary_steps,
)
from marketledger.sources.filesystem import Folder
from marketledger.sources.inputs import ALL_PARTITIONS, Selection
from marketledger.sources.schemas import VERSION_KEY
from marketledger.sources.versioned_tables import BatchLog

# Records the last commit and append markers that a ledger was compared against.
_PROGRESS_FILE = "compared.json"


@dataclass(frozen=True)
class Ledger:
    """A ledger of corrections to the ``amounts`` that ``current`` reads from a store by day."""

    name: str
    store_type: type[RunStore]
    key_columns: str
    amounts: Sequence[str]
    current: Callable[[RunStore, Selection], DataFrame]

    @property
    def key(self) -> list[str]:
        """The names of the key columns that amounts are tracked by."""
        return StructType.fromDDL(self.key_columns).names

    def post(self, warehouse: Warehouse, all_days: bool = False) -> DataFrame:
        """Append and return the changes since the last posting.

        Nothing is posted if nothing changed, and a restart never posts duplicates. Pass
        ``all_days`` after an external write to the tables, since those are not detected.
        """
        store = self.store_type(warehouse).pinned()
        log = self._log(warehouse)
        folder = Folder(warehouse.spark, log.path)
        progress = {
            "revision": store.snapshot.revision,
            "appends": _get_append_markers(store),
        }
        days = ALL_PARTITIONS
        if folder.holds(_PROGRESS_FILE) and not all_days:
            last_progress = json.loads(folder.read_bytes(_PROGRESS_FILE))
            if last_progress == progress:
                return create_empty_df(warehouse.spark, log.schema)
            if last_progress["appends"] == progress["appends"]:
                days = _get_days_written_after(store, last_progress["revision"])

        version = log.next_version()
        with small_broadcasts(warehouse.spark), temporary_steps():
            current_and_posted = self.current(store, days), log.read(days=days)
            deltas = materialize(
                compute_corrections(*current_and_posted, self.key, self.amounts)
            )
            if has_changed := not deltas.isEmpty():
                metadata = {
                    "posting_no": F.lit(version + 1),
                    "posted_at": F.current_timestamp(),
                }
                log.commit(deltas.withColumns(metadata), version)
        folder.write_bytes(_PROGRESS_FILE, json.dumps(progress).encode())
        log.free()
        return (
            log.written(version)
            if has_changed
            else create_empty_df(warehouse.spark, log.schema)
        )

    def postings(
        self, warehouse: Warehouse, days: Selection = ALL_PARTITIONS
    ) -> DataFrame:
        """Return all corrections for the selected days, each with its 1-based ``posting_no``."""
        return self._log(warehouse).read(days=days)

    def balances(
        self,
        warehouse: Warehouse,
        posting_no: int | None = None,
        days: Selection = ALL_PARTITIONS,
    ) -> DataFrame:
        """Return balances as of ``posting_no`` (default: latest), excluding all-zero rows."""
        postings = self.postings(warehouse, days)
        if posting_no is not None:
            postings = postings.filter(F.col("posting_no") <= posting_no)
        sum_exprs = [total(delta_of(amount)).alias(amount) for amount in self.amounts]
        is_nonzero = " OR ".join(f"{amount} != 0" for amount in self.amounts)
        return postings.groupBy(*self.key).agg(*sum_exprs).filter(is_nonzero)

    def _log(self, warehouse: Warehouse) -> BatchLog:
        measures = [
            f"{name} bigint" for name in (*self.amounts, *map(delta_of, self.amounts))
        ]
        columns = [
            "posting_no int",
            "posted_at timestamp",
            self.key_columns,
            "run_id string",
        ]
        schema = ", ".join(columns + measures)
        return BatchLog(warehouse.spark, warehouse.path(self.name), schema, by_day=True)


def _get_days_written_after(store: RunStore, revision: str) -> Selection:
    """Return a filter for the days written after ``revision``.

    Every change to a day, including a retraction, leaves a part at that change's revision or later.
    """
    days = {part.day for part in store.snapshot.parts if part.revision > revision}
    return Selection(days=sorted(map(date.fromisoformat, days)))


def _get_append_markers(store: RunStore) -> list[str | None]:
    """Return a marker per table that changes whenever rows are appended outside a revision."""
    warehouse = store.warehouse
    markers = [
        Folder(warehouse.spark, warehouse.path(f"{name}/_SUCCESS"))
        for name in store.tables
    ]
    return [marker.stamp() if marker.exists() else None for marker in markers]


def _read_country_sales(store: SalesStore, days: Selection) -> DataFrame:
    current_sales = get_current_country_sales(store.read(DAILY_AGG_TABLE, days))
    return current_sales.withColumnRenamed("country_code", "country")


def _read_product_sales(store: SalesStore, days: Selection) -> DataFrame:
    return current_asin_sales(store.read("sales_asin_daily", days))


def _read_stock(store: InventoryStore, days: Selection) -> DataFrame:
    return newest_batch(
        store.stock(days), ["seller_id", "inv_pool", "snapshot_date"], VERSION_KEY
    )


_MARKETPLACE_DAY_SCHEMA = """
    seller_id bigint, scope string, snapshot_date date, country string, marketplace_id string"""

COUNTRY_SALES_LEDGER = Ledger(
    "country_sales_ledger",
    SalesStore,
    _MARKETPLACE_DAY_SCHEMA,
    ("orders_count", "units_sold"),
    _read_country_sales,
)
PRODUCT_SALES_LEDGER = Ledger(
    "product_sales_ledger",
    SalesStore,
    f"{_MARKETPLACE_DAY_SCHEMA}, asin string",
    ("orders_count", "units_sold", "canceled_orders"),
    _read_product_sales,
)
STOCK_LEDGER = Ledger(
    "stock_ledger",
    InventoryStore,
    "seller_id bigint, inv_pool string, snapshot_date date, asin string",
    ("qty_available", "qty_inbound"),
    _read_stock,
)

LEDGERS = {
    ledger.name: ledger
    for ledger in (COUNTRY_SALES_LEDGER, PRODUCT_SALES_LEDGER, STOCK_LEDGER)
}
