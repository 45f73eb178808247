"""Tests for correction ledgers, whose deltas must always sum to the current metric values."""

from pathlib import Path

from marketledger.cli import main
from marketledger.operators.corrections import compute_corrections
from marketledger.plans.corrections import (
    COUNTRY_SALES_LEDGER,
    PRODUCT_SALES_LEDGER,
    STOCK_LEDGER,
)
from marketledger.plans.daily_sales import run_daily_sales
from marketledger.sources.filesystem import Folder
from marketledger.sources.versioned_tables import BatchLog
from marketledger.streaming.inventory import InventoryRefresh
from marketledger.streaming.runner import follow
from tests.builders import (
    DAY,
    MARKETPLACES,
    country_row,
    day,
    failed_page,
    on,
    single_order_page,
    response,
    run,
    stopped_at,
    unreadable,
    corrupt_day_partitions,
)
from tests.results import make_df, rows

UNITS_SOLD_COLUMNS = ["seller_id", "run_id", "units_sold", "units_sold_delta"]


def stock_page(run_id, page_no, qty_available, asin="P1"):
    summary = {"asin": asin, "inventoryDetails": {"fulfillableQuantity": qty_available}}
    return response(run_id, "fba", "UK", {"inventorySummaries": [summary]}, page_no)


def test_corrects_only_changed_keys_with_null_safe_matching(spark):
    metrics = [("same", "r", 3), ("more", "r", 5), (None, "r", 1), ("blank", "r", None)]
    deltas = [
        ("same", 4),
        ("same", -1),
        ("more", 2),
        ("gone", 7),
        ("blank", 2),
        (None, 3),
    ]
    current_df = make_df(spark, metrics, "key string, run_id string, units long")
    posted_df = make_df(spark, deltas, "key string, units_delta long")

    assert rows(compute_corrections(current_df, posted_df, ["key"], ["units"])) == [
        (None, "r", 1, -2),
        ("blank", "r", 0, -2),
        ("gone", None, 0, -7),
        ("more", "r", 5, 3),
    ]


def test_posting_late_pages_and_retractions_reads_only_affected_partitions(
    inputs, warehouse
):
    sellers = {"grows": 1, "spoils": 2, "first": 3, "second": 3, "same": 4}
    runs = [run(run_id, seller_id=seller) for run_id, seller in sellers.items()]
    inputs.add("sync_runs", *runs, run("other day", seller_id=5, **on(1)))
    responses = [
        row
        for run_id in sellers
        for row in single_order_page(run_id, units=len(run_id))
    ]
    inputs.add("api_responses", *responses, *single_order_page("other day", **on(1)))
    run_daily_sales(inputs, warehouse)
    for ledger in (COUNTRY_SALES_LEDGER, PRODUCT_SALES_LEDGER):
        ledger.post(warehouse)
    inputs.add(
        "api_responses",
        *single_order_page("grows", 2, 10),
        failed_page("spoils"),
        failed_page("second")
    )
    run_daily_sales(inputs, warehouse)

    for ledger in (COUNTRY_SALES_LEDGER, PRODUCT_SALES_LEDGER):
        with corrupt_day_partitions(warehouse, 1):
            posted = rows(ledger.post(warehouse), *UNITS_SOLD_COLUMNS)
        assert posted == [(1, "grows", 15, 10), (2, None, 0, -6), (3, "first", 5, -1)]
        initial = ledger.balances(warehouse, 1)
        current = ledger.balances(warehouse)
        assert rows(initial, "seller_id", "units_sold") == [
            (1, 5),
            (2, 6),
            (3, 6),
            (4, 4),
            (5, 2),
        ]
        assert rows(current, "seller_id", "units_sold") == [
            (1, 15),
            (3, 5),
            (4, 4),
            (5, 2),
        ]
        assert rows(ledger.post(warehouse, all_days=True)) == []
        with unreadable(list(Path(warehouse.folder).rglob("*.parquet"))):
            assert rows(ledger.post(warehouse)) == []


def test_appended_rows_are_posted_exactly_once_despite_interruptions(
    spark, inputs, warehouse, monkeypatch, capsys
):
    table = warehouse.table("orders_daily_agg")
    table.append(inputs.add("daily_agg_history", *[country_row("old", 1, units=4)] * 2))
    COUNTRY_SALES_LEDGER.post(warehouse)
    new_rows = [country_row("new", 2, units=913), country_row("next", 3, **on(1))]
    table.append_missing(
        inputs.add("daily_agg_history", *new_rows, country_row("new", 2, "EU"))
    )

    for failure_point in (
        stopped_at(BatchLog, "commit"),
        stopped_at(Folder, "write_bytes"),
    ):
        with failure_point:
            COUNTRY_SALES_LEDGER.post(warehouse)
    monkeypatch.setattr("marketledger.cli.build_session", lambda master: spark)
    cli_args = [COUNTRY_SALES_LEDGER.name, "--warehouse", warehouse.folder]
    assert main(["post-corrections", *cli_args]) == 0

    posted_df = COUNTRY_SALES_LEDGER.postings(warehouse)
    assert rows(posted_df, "posting_no", "snapshot_date", "units_sold_delta") == [
        (1, DAY, 4),
        (2, DAY, 909),
        (2, day(1), 1),
    ]
    assert main(["balances", *cli_args, "--posting", "2"]) == 0
    assert " 913|" in capsys.readouterr().out


def test_stream_posts_after_each_batch_and_resumes_on_restart(inputs, warehouse):
    inputs.add("sync_runs", run("r", "inventory", scope="UK"))
    inputs.add("api_responses", stock_page("r", 1, 3))
    inputs.add("api_responses", stock_page("r", 2, 4), stock_page("r", 3, 1, asin=None))
    # Inject a synthetic non-numeric quantity to fail the run.
    inputs.add("api_responses", stock_page("r", 4, "two"))

    def refresh():
        job = InventoryRefresh(MARKETPLACES, warehouse, ledgers=[STOCK_LEDGER])
        job.run(
            follow(inputs, "sync_runs"),
            follow(inputs, "api_responses", files_per_batch=1),
        )

    with stopped_at(
        Folder, "write_bytes", lambda folder, *_: folder.name == STOCK_LEDGER.name
    ):
        refresh()
    refresh()

    assert rows(
        STOCK_LEDGER.postings(warehouse), "posting_no", "asin", "qty_available_delta"
    ) == [
        (1, "P1", 3),
        (2, None, 1),
        (2, "P1", 4),
        (3, None, -1),
        (3, "P1", -7),
    ]
    assert rows(STOCK_LEDGER.balances(warehouse)) == []
