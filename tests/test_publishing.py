"""Tests for published tables and views, read from a separate Spark session."""

from pathlib import Path
from unittest import mock

import pytest

from marketledger.plans.daily_sales import run_daily_sales
from marketledger.plans.inventory_snapshots import run_inventory_snapshots
from marketledger.plans.item_maintenance import migrate
from marketledger.plans.publishing import (
    HISTORY_QUANTITY_COLUMNS,
    load_histories,
    migrate_histories,
    publish_warehouse,
)
from marketledger.plans.validation import SalesHistory, validate_history
from marketledger.plans.views import COUNTRY_VIEW, TOTAL_VIEW
from marketledger.plans.warehouse import Warehouse
from marketledger.sources.catalog import Dataset
from marketledger.sources.schemas import SALES_TABLES
from marketledger.sources.tables import Table
from marketledger.streaming.runner import follow
from marketledger.streaming.sales import DailyRefresh
from tests.builders import (
    DAY,
    MARKETPLACES,
    asin_row,
    at,
    country_row,
    failed_page,
    item_row,
    on,
    single_order_page,
    response,
    run,
    stock_row,
    stopped_at,
    corrupt_day_partitions,
)
from tests.results import assert_results_equal, rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "the team's warehouse")


@pytest.fixture
def seen(spark, warehouse):
    """Return a function that reads a published table or view from a new session."""
    reader_session = spark.newSession()
    return lambda name: reader_session.table(f"{warehouse.dataset_name}.{name}")


@pytest.fixture
def histories(inputs):
    for run_id, hour in (("a", 1), ("b", 30)):
        country_rows = [
            country_row(run_id, hour, country_code) for country_code in ("DE", "EU")
        ]
        inputs.add(
            "daily_agg_history", *country_rows, country_row(f"{run_id}2", hour, **on(1))
        )
        inputs.add("asin_daily_history", asin_row(run_id, hour))
        inputs.add(
            "order_items_history", *[item_row(run_id, hour, quantity_ordered=3)] * 2
        )
        inputs.add("stock_history", stock_row(run_id, 0, 5, ingested_at=at(hour)))
    return inputs


def list_data_files(warehouse):
    return sorted(Path(warehouse.folder).rglob("*.parquet"))


def test_another_session_sees_later_loads_and_added_columns(
    spark, histories, warehouse, seen
):
    legacy_items_df = histories.read("order_items_history").drop("quantity_ordered")
    migrate_histories(warehouse, {"order_items_history": legacy_items_df.schema})
    dataset = publish_warehouse(warehouse, warehouse.dataset_name)
    assert rows(seen(TOTAL_VIEW)) == []
    load_histories(histories, warehouse, before=at(10))
    assert rows(seen(TOTAL_VIEW), "run_id") == [("a",)]
    assert "quantity_ordered" not in seen("order_items_history").columns

    assert migrate_histories(warehouse)["order_items_history"] == ["quantity_ordered"]
    load_histories(histories, warehouse)

    assert rows(seen(TOTAL_VIEW), "run_id") == [("b",)]
    stored_rows = rows(seen("order_items_history"), "run_id", "quantity_ordered")
    assert stored_rows == [("a", None), ("a", None), ("b", 3), ("b", 3)]
    assert (
        spark.catalog.getTable(dataset.qualified("stock_history")).tableType
        == "EXTERNAL"
    )
    with corrupt_day_partitions(warehouse, 1):
        assert rows(
            seen(COUNTRY_VIEW).filter(f"snapshot_date = '{DAY}'"), "run_id"
        ) == [("b",)]
    catalog_history = SalesHistory.of_dataset(dataset)
    input_history = SalesHistory.of_inputs(histories)
    assert_results_equal(
        validate_history(catalog_history), validate_history(input_history)
    )


def test_republishing_recovers_from_partial_load_and_dropped_database(
    spark, histories, warehouse, seen
):
    migrate_histories(warehouse)
    publish_warehouse(warehouse, warehouse.dataset_name)
    original_write = Table._write
    with mock.patch.object(
        Table, "_write", lambda table, df: original_write(table, df.limit(1))
    ):
        load_histories(histories, warehouse)
    spark.sql(f"DROP DATABASE {warehouse.dataset_name} CASCADE")
    load_histories(histories, warehouse)
    files_before = list_data_files(warehouse)

    publish_warehouse(warehouse, warehouse.dataset_name)
    assert not any(migrate_histories(warehouse).values())
    load_histories(histories, warehouse)

    assert list_data_files(warehouse) == files_before
    for name in HISTORY_QUANTITY_COLUMNS:
        assert_results_equal(
            seen(name).select(histories.read(name).columns), histories.read(name)
        )


def test_views_reflect_batch_and_streaming_reruns_without_republishing(
    inputs, warehouse, seen
):
    def read_totals():
        return rows(
            seen(TOTAL_VIEW).filter(f"snapshot_date = '{DAY}'"), "run_id", "units_sold"
        )

    def run_stream():
        job = DailyRefresh(MARKETPLACES, warehouse)
        job.run(follow(inputs, "sync_runs"), follow(inputs, "api_responses"))

    dataset = publish_warehouse(warehouse, warehouse.dataset_name)
    inputs.add("sync_runs", run("first"), run("other day", **on(1)))
    inputs.add(
        "api_responses",
        *single_order_page("first"),
        *single_order_page("other day", **on(1)),
    )
    run_daily_sales(inputs, warehouse)
    assert read_totals() == [("first", 2)]

    inputs.add("sync_runs", run("rerun", started_at=at(50)))
    inputs.add(
        "api_responses",
        *single_order_page("rerun", units=4),
        *single_order_page("first", 2, 1),
    )
    run_stream()
    with corrupt_day_partitions(warehouse, 1):
        assert read_totals() == [("rerun", 4)]

    inputs.add("api_responses", failed_page("rerun"))
    with stopped_at(Dataset, "define_view"):
        run_daily_sales(inputs, warehouse)
    assert all(("rerun",) in rows(seen(name), "run_id") for name in SALES_TABLES)
    run_daily_sales(inputs, warehouse)

    assert read_totals() == [("first", 3)]
    for name in SALES_TABLES:
        assert_results_equal(seen(name), warehouse.table(name).read())
    report_df = validate_history(SalesHistory.of_dataset(dataset))
    assert rows(report_df, "items_row_count", "total_view_result") == [
        (1, "PASS"),
        (2, "PASS"),
    ]


def test_new_tables_and_columns_are_published_automatically(histories, warehouse, seen):
    legacy_items_df = histories.read("order_items_history").drop("seller_sku")
    warehouse.copy_in("order_items_raw", legacy_items_df)
    publish_warehouse(warehouse, warehouse.dataset_name)
    assert seen("order_items_raw").columns == legacy_items_df.columns
    histories.add("sync_runs", run("stock", "inventory", scope="UK"))
    payload = {
        "inventorySummaries": [
            {"asin": "P1", "inventoryDetails": {"fulfillableQuantity": 4}}
        ]
    }
    histories.add("api_responses", response("stock", "fba", "UK", payload))

    migrate(warehouse)
    run_inventory_snapshots(histories, warehouse)

    assert rows(seen("order_items_raw"), "seller_sku") == [(None,)] * 4
    assert rows(seen("inventory_fba"), "asin", "qty_available") == [("P1", 4)]


def test_attach_rejects_conflicting_or_invalid_dataset_names(
    spark, warehouse, tmp_path
):
    warehouse.attach(warehouse.dataset_name)

    with pytest.raises(ValueError, match="taken by another"):
        Warehouse(spark, tmp_path / "other").attach(warehouse.dataset_name)
    with pytest.raises(ValueError, match="published as"):
        warehouse.attach("second_name")
    with pytest.raises(ValueError, match="not a name"):
        warehouse.attach("a`; DROP")
