"""Tests for the daily sales tables, run statuses and job. Malformed bodies are synthetic."""

import json
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.types import StructType

from marketledger.operators import paging, sales_tables
from marketledger.operators.replies import verify_replies
from marketledger.operators.run_status import compute_run_status
from marketledger.operators.sales_runs import SalesRuns
from marketledger.plans import daily_sales
from marketledger.plans.daily_sales import run_daily_sales, get_write_report
from marketledger.plans.run_log import RunLog
from marketledger.plans.validation import ingest_and_validate
from marketledger.queries.daily_sales import daily_run_replies
from marketledger.sources.inputs import Selection
from marketledger.sources.revisions import Revision
from marketledger.sources.schemas import INPUT_SCHEMAS, SALES_TABLES
from marketledger.sources.tables import mark_required
from tests.builders import (
    DAY,
    MARKETPLACES,
    at,
    day,
    item,
    items,
    orders_response,
    order,
    response,
    run,
    stopped_at,
)
from tests.results import assert_results_equal, rows


@pytest.fixture
def awkward_run(inputs):
    """Build a run with duplicate orders and pages, non-Amazon orders and unknown marketplaces."""
    inputs.add("sync_runs", run("r", debug_items=True))
    first_page = orders_response(
        "r",
        order("A", Gift={"note": None}),
        order("B", status="Canceled"),
        order("C", "M-FR", channel="Non-Amazon"),
        order("D", "M-FR", "CANCELLED", "Non-Amazon"),
        order("E", "M-FR", "Pending", None),
        token="more",
    )
    second_page = orders_response(
        "r",
        order("A"),
        order("F", "X2", None, " amazon.es "),
        order("G", "X1"),
        order(None, status="Canceled"),
        order("H"),
        page_no=2,
    )
    item_pages = [
        items("r", "A", item("P1", 2), item("P1", "3", 1)),
        items("r", "A", item(None, 1.9), page_no=2),
        items("r", "B", item("P1", 4)),
        items("r", "C", item("P2", 5)),
        items("r", "D", item("P3")),
        items("r", "E", item("P3", 1, 3)),
        items("r", "F", item("P1", 2)),
        items("r", "G", item("P1")),
        items("r", "H"),
        items("r", "unlisted", item("P9")),
    ]
    orphans = [
        orders_response("unregistered", order("A")),
        items("unregistered", "A", item("P1")),
    ]
    inputs.add("api_responses", first_page, second_page, *item_pages, *orphans)
    inputs.add("api_responses", first_page, item_pages[0])
    return SalesRuns.read(inputs)


def add_single_order_runs(inputs, *runs):
    """Register each run with API responses for a single two-unit order."""
    inputs.add("sync_runs", *runs)
    for run_row in runs:
        run_id = run_row["run_id"]
        partition = {"snapshot_date": run_row["snapshot_date"]}
        responses = orders_response(run_id, order("A"), **partition), items(
            run_id, "A", item("P1", 2), **partition
        )
        inputs.add("api_responses", *responses)


def test_product_sales_count_every_occurrence(awkward_run):
    sales = sales_tables.sales_asin_daily(awkward_run, MARKETPLACES)

    metric_columns = ["orders_count", "units_sold", "canceled_orders"]
    assert rows(sales, "country", "marketplace_id", "asin", *metric_columns) == [
        ("DE", "M-DE", "P1", 2, 8, 1),
        ("FR", "M-FR", "P2", 0, 0, 0),
        ("FR", "M-FR", "P3", 1, 0, 1),
        ("UNK", "X1", "P1", 1, 1, 0),
        ("UNK", "X2", "P1", 1, 2, 0),
    ]


def test_country_sales_deduplicate_order_count_but_not_units(awkward_run, inputs):
    inputs.add("sync_runs", run("silent", scope="UK"), run("nowhere", scope="FE"))
    sales = sales_tables.orders_daily_agg(SalesRuns.read(inputs), MARKETPLACES)

    assert rows(sales, "run_id", *sales.columns[-6:]) == [
        ("r", "DE", "M-DE", 2, 10, 2, 2),
        ("r", "EU", "__ALL__", 5, 13, 2, 2),
        ("r", "FR", "M-FR", 1, 0, 2, 2),
        ("r", "IT", "M-IT", 0, 0, 2, 2),
        ("r", "UNK", "X2", 2, 3, 2, 2),
        ("silent", "UK", "M-UK", 0, 0, 0, 0),
    ]


def test_raw_orders_preserve_position_and_unknown_fields(awkward_run):
    raw_df = sales_tables.orders_raw(
        awkward_run, MARKETPLACES, annotate_debug_runs=True
    )
    actual = rows(
        raw_df, "page_no", "order_pos", "order_status", "units_sold", "raw_json_str"
    )

    assert [row[3] for row in actual] == [5, 0, 0, 0, 0, 5, 2, 1, 0]
    assert actual[6][:3] == (2, 2, "") and actual[8][:2] == (2, 5)
    annotated = order("A", Gift={"note": None}, _debug_units_sold=5, _debug_valid=True)
    assert json.loads(actual[0][4]) == annotated


def test_reply_reports_metrics_and_passes_verification(awkward_run, spark, inputs):
    verified = verify_replies(daily_run_replies(spark, inputs.folder)).first()
    reply = json.loads(verified.reply)

    assert (verified.verdict, verified.response_status) == ("OK", "200")
    counts = [
        "orders_raw_total",
        "orders_canceled_total",
        "items_rows_count",
        "asin_stats_count",
    ]
    assert [reply[name] for name in counts] == [10, 3, 12, 5]
    assert (reply["orders_count"], reply["units_sold"]) == (5, 13)
    assert reply["breakdown"]["UNK"] == {
        "marketplace_id": "X2",
        "orders_count": 2,
        "units_sold": 3,
    }
    assert reply["time_window"]["start_utc"] == "2026-03-09T23:00:00Z"
    assert [reply["bq"][name]["inserted"] for name in SALES_TABLES] == [9, 12, 5, 5]
    assert (
        reply["debug"]["parsed_orders_len"]
        == reply["debug"]["agg_pre"]["total_orders"]
        == 9
    )
    assert reply["debug"]["list_orders"]["orders_in_batch"] == 5
    assert reply["debug"]["list_orders_by_country"] is None
    assert reply["debug"]["order_items_sample"]["items_len"] == 2
    by_status = [
        tuple(entry.values()) for entry in reply["debug"]["parsed_status_breakdown"]
    ]
    assert by_status[:2] + by_status[-1:] == [
        ("CANCELLED", 1),
        ("Canceled", 1),
        ("UNKNOWN", 1),
    ]
    by_marketplace = [
        tuple(entry.values())
        for entry in reply["debug"]["agg_pre"]["by_marketplace_id"]
    ]
    assert by_marketplace == [("M-DE", 4), ("M-FR", 3), ("X1", 1), ("X2", 1)]
    assert reply["debug"]["order_items_by_country"]["IT"]["http_status"] is None


def test_caps_truncate_orders_but_raw_totals_include_full_last_page(inputs):
    caps = {
        "orders": {"max_orders": 4},
        "pages": {"max_pages": 1},
        "none": {},
        "ended": {},
    }
    inputs.add(
        "sync_runs", *[run(run_id, **cap) for run_id, cap in caps.items()], run("empty")
    )
    pages = [
        orders_response(
            run_id,
            {},
            *[order(f"{page}-{position}") for position in range(3)],
            page_no=page,
            token="" if (run_id, page) == ("ended", 5000) else "more",
        )
        for run_id in caps
        for page in (1, 5000, 9000)
    ]
    inputs.add("api_responses", *pages)
    sales = SalesRuns.read(inputs)

    assert rows(paging.compute_capped_fetch_counts(sales)) == [
        ("empty", 0, 0, None, 0, 0),
        ("ended", 2, 6, "5000-2", 8, 0),
        ("none", 3, 9, "9000-2", 12, 0),
        ("orders", 2, 4, "5000-0", 8, 0),
        ("pages", 1, 3, "1-2", 4, 0),
    ]


def test_restart_completes_partial_writes_idempotently(awkward_run, inputs, warehouse):
    with stopped_at(Revision, "write", lambda _, table, df: table == "order_items_raw"):
        run_daily_sales(inputs, warehouse)
    with stopped_at(RunLog, "record"):
        run_daily_sales(inputs, warehouse)

    restart_report = rows(run_daily_sales(inputs, warehouse))
    rerun_report = rows(run_daily_sales(inputs, warehouse))

    assert rerun_report == restart_report
    for name, expected in sales_tables.build_tables(awkward_run, MARKETPLACES).items():
        stored = warehouse.table(name).read().toArrow()
        assert_results_equal(stored, expected)
        assert set(rows(stored, "ingested_at")) == {(at(25),)}
    assert warehouse.table("sales_run_log").read().count() == 1


def test_stores_only_selected_complete_runs_and_retries_failed_runs(inputs, warehouse):
    other_runs = [
        run("dry", dry=True),
        run("UK", scope="UK"),
        run("later", snapshot_date=day(1)),
    ]
    add_single_order_runs(inputs, run("sound"), *other_runs)
    inputs.add("sync_runs", run("late"))
    inputs.add("api_responses", orders_response("late", order("A")))
    partition_filter = Selection(scopes=["eu"], days=[DAY])

    report = run_daily_sales(inputs, warehouse, partition_filter)

    assert rows(report, "run_id", "ok") == [
        ("dry", True),
        ("late", False),
        ("sound", True),
    ]
    for name in SALES_TABLES:
        assert set(rows(warehouse.table(name).read(), "run_id")) == {("sound",)}

    inputs.add("api_responses", items("late", "A", item("P1"), snapshot_date=day(2)))
    run_daily_sales(inputs, warehouse, partition_filter)
    assert rows(warehouse.table("orders_raw").read(), "run_id") == [
        ("late",),
        ("sound",),
    ]


def test_dry_run_writes_nothing_and_exceeded_caps_only_set_flag(inputs, warehouse):
    caps = {"at": {"max_orders": 1, "max_pages": 1}, "orders": {"max_orders": 0}}
    caps["pages"] = {"max_pages": 0}
    add_single_order_runs(inputs, *[run(run_id, **cap) for run_id, cap in caps.items()])

    report = run_daily_sales(inputs, warehouse, dry=True)

    assert rows(report, "run_id", "dry", "units_sold", "exceeds_caps") == [
        ("at", True, 2, False),
        ("orders", True, 2, True),
        ("pages", True, 2, True),
    ]
    assert not Path(warehouse.folder).exists()


def test_distinguishes_excessive_nesting_from_malformed_json(inputs):
    def make_nested_json(depth):
        return (
            '{"payload":' * (depth - 1)
            + '{"Orders":null,"note":"[[[\\"{"'
            + "}" * depth
        )

    inputs.add("sync_runs", *map(run, ["deep", "deep items", "deepest", "torn"]))
    inputs.add(
        "api_responses",
        response("deep", "orders", "EU", make_nested_json(1000)),
        response("deepest", "orders", "EU", make_nested_json(999)),
        response("torn", "orders", "EU", make_nested_json(999)[:-1]),
        orders_response("deep items", order("A")),
        response("deep items", "order_items", "A", make_nested_json(1000)),
    )

    assert rows(compute_run_status(SalesRuns.read(inputs)), "run_id", "error") == [
        ("deep", "an orders page is nested too deeply to parse"),
        ("deep items", "the item response is nested too deeply to parse (order A)"),
        ("deepest", None),
        ("torn", "an orders page is not a JSON object"),
    ]


def test_rejected_country_row_fails_run_but_dropped_columns_do_not(inputs, warehouse):
    add_single_order_runs(inputs, run("small"))
    inputs.add("sync_runs", run("large"))
    inputs.add(
        "api_responses",
        orders_response("large", order("A")),
        items("large", "A", item("P1", 999)),
    )
    narrow_ddl = INPUT_SCHEMAS["daily_agg_history"].replace(
        "units_sold bigint", "units_sold tinyint"
    )
    warehouse.table("orders_daily_agg").ensure(StructType.fromDDL(narrow_ddl))
    legacy_ddl = INPUT_SCHEMAS["asin_daily_history"].replace(
        "canceled_orders bigint,", ""
    )
    warehouse.table("sales_asin_daily").ensure(StructType.fromDDL(legacy_ddl))

    report = run_daily_sales(inputs, warehouse)

    assert rows(report, "run_id", "ok", "status", "dropped_columns") == [
        ("large", False, "BQ_INSERT_FAILED", []),
        ("small", True, "200", ["sales_asin_daily.canceled_orders"]),
    ]
    assert "EU total" in report.filter("NOT ok").first().error
    for name in SALES_TABLES:
        assert set(rows(warehouse.table(name).read(), "run_id")) == {("small",)}
    assert warehouse.table("rejected_sales_rows").read().count() == 2


def test_write_report_counts_inserted_and_rejected_rows_per_table(inputs, warehouse):
    inputs.add(
        "sync_runs", run("fits", filter_mode=""), run("refused"), run("dry", dry=True)
    )
    for run_id in ("fits", "refused", "dry"):
        item_page = items(run_id, "A", item("P1"), item(""), item(None))
        inputs.add("api_responses", orders_response(run_id, order("A")), item_page)
    tables = sales_tables.build_tables(SalesRuns.read(inputs), MARKETPLACES)
    schemas = {
        "order_items_raw": mark_required(
            tables["order_items_raw"].drop("country").schema, "asin"
        ),
        "orders_daily_agg": mark_required(
            tables["orders_daily_agg"].schema, "filter_mode"
        ),
    }
    declared = {
        name: warehouse.table(name).ensure(schema) for name, schema in schemas.items()
    }

    report = run_daily_sales(inputs, warehouse)

    assert rows(report, "stage") == [("bq_insert",), ("complete",), ("complete",)]
    assert rows(get_write_report(warehouse)) == [
        ("fits", "order_items_raw", 3, 2, 1, ["country"], False, "200"),
        ("fits", "orders_daily_agg", 4, 4, 0, [], False, "200"),
        ("fits", "orders_raw", 1, 1, 0, [], False, "200"),
        ("fits", "sales_asin_daily", 1, 1, 0, [], False, "200"),
        ("refused", "order_items_raw", 3, 0, 1, ["country"], False, "BQ_INSERT_FAILED"),
        ("refused", "orders_daily_agg", 4, 0, 4, [], True, "BQ_INSERT_FAILED"),
        ("refused", "orders_raw", 1, 0, 0, [], False, "BQ_INSERT_FAILED"),
        ("refused", "sales_asin_daily", 1, 0, 0, [], False, "BQ_INSERT_FAILED"),
    ]
    assert [warehouse.table(name).read().count() for name in sorted(tables)] == [
        2,
        4,
        1,
        1,
    ]
    assert {name: warehouse.table(name).schema() for name in schemas} == declared


def test_run_is_logged_again_when_failure_status_changes(inputs, warehouse):
    inputs.add("sync_runs", run("r"))
    for page, status in [(2, 429), (1, 403)]:
        inputs.add("api_responses", response("r", "orders", "EU", "", page, status))
        run_daily_sales(inputs, warehouse)

    assert rows(warehouse.table("sales_run_log").read(), "status") == [
        ("403",),
        ("429",),
    ]


def test_ingestion_parses_only_changed_runs_and_validates_against_stored_rows(
    inputs, warehouse
):
    add_single_order_runs(
        inputs, run("grows"), run("same", seller_id=2), run("dry", dry=True)
    )
    assert rows(ingest_and_validate(inputs, warehouse), "accepted") == [(True,)] * 3
    late_pages = orders_response("grows", order("B"), page_no=2), items(
        "grows", "B", item("P1", 5)
    )
    inputs.add("api_responses", *late_pages, orders_response("same", order("A")))

    original_with_reply = daily_sales.with_reply
    parsed_run_ids = set()

    def spy_with_reply(statuses, **kwargs):
        parsed_run_ids.update(rows(kwargs["api_responses"], "run_id"))
        return original_with_reply(statuses, **kwargs)

    with mock.patch.object(daily_sales, "with_reply", spy_with_reply):
        report = ingest_and_validate(inputs, warehouse)

    assert rows(report, "run_id", "units_sold", "stored_units_sold", "accepted") == [
        ("dry", 2, 0, True),
        ("grows", 7, 7, True),
        ("same", 2, 2, True),
    ]
    assert parsed_run_ids == {("grows",)}


def test_ingestion_distinguishes_source_duplicates_from_duplicate_writes(
    inputs, warehouse
):
    inputs.add("sync_runs", run("relisted", seller_id=2))
    responses = orders_response("relisted", order("A"), order("A")), items(
        "relisted", "A", item("P1")
    )
    inputs.add("api_responses", *responses)
    add_single_order_runs(inputs, run("rewritten"))
    assert rows(ingest_and_validate(inputs, warehouse), "accepted") == [(True,)] * 2
    items_table = warehouse.table("order_items_raw")

    items_table.append(items_table.read().filter("run_id = 'rewritten'"))

    report = ingest_and_validate(inputs, warehouse)
    assert rows(
        report, "run_id", "relisted_item_keys", "repeated_item_keys", "accepted"
    ) == [
        ("relisted", 1, 0, True),
        ("rewritten", 0, 1, False),
    ]
