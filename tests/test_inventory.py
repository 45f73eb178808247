"""Tests for inventory snapshots and the snapshot job. The malformed bodies are synthetic."""

from pathlib import Path
from unittest import mock

import pytest

from marketledger.plans import inventory_snapshots
from marketledger.plans.inventory_snapshots import (
    InventoryStore,
    run_inventory_snapshots,
    read_stock_history,
)
from marketledger.plans.late_runs import complete_late_inventory
from marketledger.plans.publishing import publish_warehouse
from marketledger.plans.warehouse import Warehouse
from marketledger.queries.inventory import inventory_fba
from marketledger.sources.inputs import Selection
from marketledger.sources.revisions import Retention, Revision, RevisionStore
from marketledger.streaming.inventory import InventoryRefresh
from marketledger.streaming.runner import follow
from tests.builders import MARKETPLACES, on, response, run, stopped_at, unreadable
from tests.results import rows


def entry(reserved=None, pending_customer_qty=None, **details):
    reserved_quantity = {
        "totalReservedQuantity": reserved,
        "pendingCustomerOrderQuantity": pending_customer_qty,
    }
    return {
        "asin": "P1",
        "inventoryDetails": {"reservedQuantity": reserved_quantity, **details},
    }


def fba(run_id, pool, *entries, **overrides):
    return response(
        run_id, "fba", pool, {"payload": {"inventorySummaries": entries}}, **overrides
    )


def units(run_id, available, pool="UK", **overrides):
    return fba(run_id, pool, entry(fulfillableQuantity=available), **overrides)


def collect_tables(store):
    return {name: rows(store.read(name)) for name in store.tables}


def awd(run_id, *available):
    listings = [
        {"asin": "P1", "availableQuantity": n, "totalQuantity": "x"} for n in available
    ]
    return response(run_id, "awd", "US_AWD", {"listingInventory": listings})


@pytest.fixture
def landed(inputs):
    scope_by_run = {
        "both": "NA",
        "no bulk": "NA",
        "half": "EU",
        "junk": "UK",
        "one": "UK",
        "far": "FE",
    }
    runs = [
        run(run_id, "inventory", scope=scope) for run_id, scope in scope_by_run.items()
    ]
    inputs.add(
        "sync_runs", *runs, run("dry", "inventory", scope="UK", dry=True), run("sales")
    )
    inputs.add(
        "api_responses",
        *[fba("both", "US", entry(), entry()), awd("both", 5)],
        *[fba("no bulk", "US", entry("two")), fba("half", "DE", entry())],
        *[fba("junk", "UK", entry(1, "two")), fba("dry", "UK", entry())],
        *[fba("one", "UK", entry()), fba("one", "US", entry("two")), awd("one", 1)],
    )
    return inputs


def test_stock_levels_are_summed_clamped_and_null_for_invalid_input(spark, inputs):
    inputs.add("sync_runs", run("r", "inventory"))
    inbound = {"inboundWorkingQuantity": 1, "inboundShippedQuantity": "2"}
    entries = [
        entry(5, 2, fulfillableQuantity=7.9, **inbound),
        entry(1, 4, fulfillableQuantity=""),
        {},
        entry("two", 1, inboundReceivingQuantity="2.5"),
    ]
    inputs.add("api_responses", fba("r", "UK", *entries), fba("r", "US", entry()))

    stock_df = inventory_fba(spark, inputs.folder)

    assert rows(stock_df, "entry_pos", *stock_df.columns[7:-1]) == [
        (1, "M-UK", 7, 3, 5, 2, 3),
        (2, "M-UK", 0, 0, 1, 4, 0),
        (3, "M-UK", 0, 0, 0, 0, 0),
        (4, "M-UK", 0, None, None, 1, None),
    ]


def test_complete_runs_are_stored_exactly_once_across_restarts(landed, warehouse):
    with stopped_at(Revision, "write", lambda _, table, df: table == "inventory_awd"):
        run_inventory_snapshots(landed, warehouse)
    run_inventory_snapshots(landed, warehouse)
    report = run_inventory_snapshots(landed, warehouse)

    assert rows(report, "run_id", "stage", "fba_rows_count", "inserted") == [
        ("both", "complete", 2, [("inventory_fba", 2), ("inventory_awd", 1)]),
        ("dry", "complete", 1, []),
        ("far", "complete", 0, []),
        ("half", "fba_summary", None, []),
        ("junk", "error", None, []),
        ("no bulk", "awd_summary", None, []),
        ("one", "complete", 1, [("inventory_fba", 1)]),
    ]
    assert rows(
        read_stock_history(warehouse), "run_id", "inv_pool", "qty_available"
    ) == [
        *[("both", "US", 0)] * 2,
        ("both", "US_AWD", 5),
        ("one", "UK", 0),
    ]


def test_dry_run_reports_selected_scope_without_writing(landed, warehouse):
    report = run_inventory_snapshots(
        landed, warehouse, Selection(scopes=["NA"]), dry=True
    )

    assert rows(report, "run_id", "ok", "inserted") == [
        ("both", True, []),
        ("no bulk", False, []),
    ]
    assert not Path(warehouse.folder).exists()


def test_incremental_load_of_late_pages_matches_full_rebuild(
    spark, inputs, warehouse, tmp_path
):
    run_ids = ["grows", "spoils", "same", "stray pool", "empty page"]
    runs = [run(run_id, "inventory", scope="UK") for run_id in [*run_ids, "late"]]
    inputs.add("sync_runs", *runs, run("bulk", "inventory", scope="NA"))
    inputs.add(
        "api_responses",
        *[units(run_id, 2) for run_id in run_ids],
        units("bulk", 1, "US"),
    )
    run_inventory_snapshots(inputs, warehouse)
    inputs.add(
        "api_responses",
        *[units("grows", 5, page_no=2, **on(1)), units("spoils", "two", page_no=2)],
        *[
            units("same", 2),
            units("stray pool", 9, "US"),
            fba("empty page", "UK", page_no=2),
        ],
        *[units("late", 3), awd("bulk", 4, 6)],
    )

    report = complete_late_inventory(inputs, warehouse)

    assert rows(report) == [
        ("bulk", "complete", "added", 1, 2, 11),
        ("empty page", "complete", "unchanged", 1, 0, 2),
        ("grows", "complete", "replaced", 2, 0, 7),
        ("late", "complete", "added", 1, 0, 3),
        ("same", "complete", "unchanged", 1, 0, 2),
        ("spoils", "error", "withdrawn", 0, 0, 0),
        ("stray pool", "complete", "unchanged", 1, 0, 2),
    ]
    store = InventoryStore(warehouse)
    fresh_warehouse = Warehouse(spark, tmp_path / "fresh")
    expected = rows(run_inventory_snapshots(inputs, fresh_warehouse))
    assert collect_tables(store) == collect_tables(InventoryStore(fresh_warehouse))
    assert rows(store.stock(Selection(scopes=["NA"])), "qty_available") == [
        (1,),
        (4,),
        (6,),
    ]
    store.tidy()
    data_files = list(
        Path(warehouse.folder).glob("inventory_revisions/inventory_*/**/*.parquet")
    )
    with unreadable(data_files), mock.patch.object(
        inventory_snapshots, "stock_pages"
    ) as mock_stock_pages:
        assert rows(run_inventory_snapshots(inputs, warehouse)) == expected
    mock_stock_pages.assert_not_called()


def test_other_sessions_see_both_tables_update_atomically(spark, inputs, warehouse):
    inputs.add("sync_runs", run("r", "inventory", scope="NA"))
    inputs.add("api_responses", units("r", 1, "US"), awd("r", 10))
    run_inventory_snapshots(inputs, warehouse)
    dataset = publish_warehouse(warehouse, warehouse.dataset_name)
    reader_session = spark.newSession()
    inputs.add(
        "api_responses", units("r", 2, "US", page_no=2), awd("r", 20) | {"page_no": 2}
    )

    def read_published_quantities():
        tables = [
            reader_session.table(dataset.qualified(name))
            for name in InventoryStore.tables
        ]
        return [rows(table, "qty_available") for table in tables]

    with stopped_at(Revision, "_record"):
        run_inventory_snapshots(inputs, warehouse)
    assert read_published_quantities() == [[(1,)], [(10,)]]
    run_inventory_snapshots(inputs, warehouse)
    assert read_published_quantities() == [[(1,), (2,)], [(10,), (20,)]]


def test_previously_appended_run_is_not_reinserted(spark, inputs, warehouse):
    inputs.add(
        "sync_runs",
        *[run(run_id, "inventory", scope="UK") for run_id in ("copied", "new")],
    )
    inputs.add("api_responses", units("copied", 1))
    existing_df = inventory_fba(spark, inputs.folder).selectExpr(
        "*", "now() AS ingested_at"
    )
    warehouse.copy_in("inventory_fba", existing_df)
    inputs.add("api_responses", units("new", 2))

    report = run_inventory_snapshots(inputs, warehouse)

    assert rows(report, "run_id", "inserted") == [
        ("copied", []),
        ("new", [("inventory_fba", 1)]),
    ]
    assert rows(read_stock_history(warehouse), "run_id", "qty_available") == [
        ("copied", 1),
        ("new", 2),
    ]


def test_stream_continues_from_batch_job_and_recovers_from_failure(inputs, warehouse):
    inputs.add(
        "sync_runs",
        *[run(run_id, "inventory", scope="UK") for run_id in ("grows", "spoils")],
    )
    inputs.add(
        "api_responses", units("grows", 1), units("spoils", 9), units("unknown", 4)
    )
    inputs.add("api_responses", units("grows", 2, page_no=2))
    run_inventory_snapshots(inputs, warehouse)
    inputs.add(
        "api_responses", units("grows", 4, page_no=3), units("spoils", "two", page_no=2)
    )

    def run_refresh():
        job = InventoryRefresh(MARKETPLACES, warehouse, Retention(max_replaced_share=0))
        job.run(
            follow(inputs, "sync_runs"),
            follow(inputs, "api_responses", files_per_batch=1),
        )
        return rows(
            job.current_pools(), "seller_id", "run_id", "entries", "qty_available"
        )

    with stopped_at(RevisionStore, "tidy"):
        run_refresh()
    assert rows(read_stock_history(warehouse), "qty_available") == [(1,), (2,), (9,)]
    inputs.add("sync_runs", run("unknown", "inventory", scope="UK", seller_id=2))

    assert run_refresh() == [(1, "grows", 3, 7), (2, "unknown", 1, 4)]
