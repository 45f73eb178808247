"""Tests for late data that extends or invalidates stored runs: revisions, recovery, replies and cleanup."""

import json
from functools import partial
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from marketledger.operators.sales_runs import SalesRuns
from marketledger.operators.sales_tables import build_tables
from marketledger.plans import daily_sales, late_runs
from marketledger.plans.daily_sales import run_daily_sales
from marketledger.plans.late_runs import complete_late_runs
from marketledger.plans.sales_store import SalesStore
from marketledger.plans.warehouse import Warehouse
from marketledger.session import get_shared_dir
from marketledger.sources import filesystem
from marketledger.sources.filesystem import Folder
from marketledger.sources.inputs import Selection
from marketledger.sources.revisions import (
    RevisionPartition,
    Retention,
    Revision,
    RevisionStore,
    _select_partitions_to_compact,
)
from marketledger.sources.schemas import SALES_TABLES
from marketledger.sources.tables import mark_required
from marketledger.sources.versioned_tables import BatchLog
from marketledger.streaming.runner import follow
from marketledger.streaming.sales import DailyRefresh
from tests.builders import (
    DAY,
    MARKETPLACES,
    asin_row,
    country_row,
    failed_page,
    item,
    items,
    orders_response,
    on,
    order,
    single_order_page,
    run,
    stopped_at,
    unreadable,
    corrupt_day_partitions,
)
from tests.results import assert_results_equal, rows


def collect_tables(store):
    return {name: rows(store.read(name)) for name in SALES_TABLES}


def count_rows_on_disk(warehouse, table):
    files = Path(warehouse.path(f"sales_revisions/{table}")).rglob("*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def list_checkpoints(spark):
    """Return only this process's checkpoint names, since other processes may share the directory."""
    return {
        folder.name for folder in Folder(spark, get_shared_dir(spark)).own_folders()
    }


def test_incremental_load_matches_full_rebuild(spark, inputs, warehouse, tmp_path):
    run_ids = ["grows", "spoils", "same", "stray page"]
    inputs.add(
        "sync_runs", *map(run, [*run_ids, "late", "never"]), run("dry", dry=True)
    )
    inputs.add(
        "api_responses",
        *[
            response
            for run_id in [*run_ids, "dry"]
            for response in single_order_page(run_id)
        ],
    )
    first_report = complete_late_runs(inputs, warehouse)
    late_responses = [
        *single_order_page("grows", 2, 5),
        failed_page("spoils"),
        *single_order_page("late"),
        *single_order_page("same"),
    ]
    inputs.add(
        "api_responses", *late_responses, items("stray page", "unlisted", item("P9"))
    )
    checkpoints_before = list_checkpoints(spark)

    second_report = complete_late_runs(inputs, warehouse)

    assert rows(first_report.filter("action = 'added'"), "run_id") == [
        (run_id,) for run_id in sorted(run_ids)
    ]
    assert rows(second_report.drop("reply")) == [
        ("grows", "complete", "replaced", 2, 2, 4, 1, 2, 7),
        ("late", "complete", "added", 1, 1, 4, 1, 1, 2),
        ("never", "orders_list", "unchanged", 0, 0, 0, 0, 0, 0),
        ("same", "complete", "unchanged", 1, 1, 4, 1, 1, 2),
        ("spoils", "orders_list", "withdrawn", 0, 0, 0, 0, 0, 0),
        ("stray page", "complete", "unchanged", 1, 1, 4, 1, 1, 2),
    ]
    reply = json.loads(dict(rows(second_report, "run_id", "reply"))["grows"])
    assert (reply["units_sold"], reply["bq"]["orders_raw"]["inserted"]) == (7, 2)
    fresh_warehouse = Warehouse(spark, tmp_path / "fresh")
    run_daily_sales(inputs, fresh_warehouse)
    assert collect_tables(SalesStore(warehouse)) == collect_tables(
        SalesStore(fresh_warehouse)
    )

    committed_revision = SalesStore(warehouse).snapshot.revision
    assert set(rows(complete_late_runs(inputs, warehouse), "action")) == {
        ("unchanged",)
    }
    assert SalesStore(warehouse).snapshot.revision == committed_revision
    assert [count_rows_on_disk(warehouse, name) for name in SALES_TABLES] == [
        5,
        5,
        16,
        4,
    ]
    assert (
        list_checkpoints(spark) == checkpoints_before
        and warehouse.superseded_folders() == []
    )


def test_aggregates_orders_once_and_skips_digest_when_row_counts_change(
    inputs, warehouse
):
    inputs.add("sync_runs", run("r", debug_items=True))
    inputs.add("api_responses", *single_order_page("r"))
    totals_patch = mock.patch.object(
        SalesRuns,
        "with_item_totals",
        autospec=True,
        side_effect=SalesRuns.with_item_totals,
    )
    digest_patch = mock.patch.object(
        late_runs, "multiset_digest", wraps=late_runs.multiset_digest
    )

    with totals_patch as mock_totals, digest_patch as mock_digest:
        report = complete_late_runs(inputs, warehouse)

    assert rows(report.drop("reply")) == [("r", "complete", "added", 1, 1, 4, 1, 1, 2)]
    assert (
        sum(not call.kwargs.get("repeated") for call in mock_totals.call_args_list) == 1
    )
    assert not mock_digest.called


def test_row_counts_are_reported_without_scanning_detail_tables(inputs, warehouse):
    inputs.add("sync_runs", run("r"))
    inputs.add("api_responses", *single_order_page("r"), *single_order_page("r", 2, 5))
    complete_late_runs(inputs, warehouse)
    revisions_dir = Path(warehouse.path("sales_revisions"))
    detail_tables = ["orders_raw", "order_items_raw", "sales_asin_daily"]

    with unreadable(
        [
            file
            for name in detail_tables
            for file in (revisions_dir / name).rglob("*.parquet")
        ]
    ):
        report = rows(complete_late_runs(inputs, warehouse).drop("reply"))

    assert report == [("r", "complete", "unchanged", 2, 2, 4, 1, 2, 7)]


def test_stored_metrics_account_for_appended_duplicate_and_null_key_rows(
    inputs, warehouse
):
    agg_rows = [country_row("copied", 1, country, 3) for country in ("DE", "DE", "EU")]
    warehouse.copy_in("orders_daily_agg", inputs.add("daily_agg_history", *agg_rows))
    asin_rows = [asin_row("copied", 1), asin_row("odd", 1, "P7"), asin_row(None, 1)]
    warehouse.copy_in("sales_asin_daily", inputs.add("asin_daily_history", *asin_rows))
    inputs.add("sync_runs", *map(run, ["copied", "odd", "empty", "never"]))
    orders_page = orders_response(
        "odd", order("A"), order("A"), order(None), order("B", marketplace=None)
    )
    items_page = items("odd", "A", item("P1", 2), item(None))
    inputs.add(
        "api_responses",
        *single_order_page("copied"),
        orders_page,
        orders_page,
        items_page,
        orders_response("empty"),
    )

    report = complete_late_runs(inputs, warehouse)

    assert rows(report.drop("stage", "action", "reply")) == [
        ("copied", 0, 0, 3, 1, 2, 6),
        ("empty", 0, 0, 4, 0, 0, 0),
        ("never", 0, 0, 0, 0, 0, 0),
        ("odd", 2, 4, 4, 2, 1, 6),
    ]


def test_readers_never_see_partial_run_after_job_failure(inputs, warehouse):
    inputs.add("sync_runs", run("grows"))
    inputs.add("api_responses", *single_order_page("grows"))
    run_daily_sales(inputs, warehouse)
    store = SalesStore(warehouse)
    pinned_store = store.pinned()
    before = collect_tables(store)
    inputs.add("api_responses", *single_order_page("grows", 2))

    for injected_failure in (
        stopped_at(Revision, "write", lambda _, table, df: table == "sales_asin_daily"),
        stopped_at(Revision, "_record"),
    ):
        with injected_failure:
            run_daily_sales(inputs, warehouse)
        assert collect_tables(store) == before
    inputs.add("api_responses", *single_order_page("grows", 3))
    with stopped_at(RevisionStore, "tidy"):
        run_daily_sales(inputs, warehouse)

    rebuilt_tables = build_tables(SalesRuns.read(inputs), MARKETPLACES)
    expected = {name: rows(table) for name, table in rebuilt_tables.items()}
    assert collect_tables(store) == expected and collect_tables(pinned_store) == before
    run_daily_sales(inputs, warehouse)
    assert (
        collect_tables(store) == expected
        and count_rows_on_disk(warehouse, "orders_raw") == 3
    )


def test_replacing_run_does_not_rewrite_other_runs_or_read_other_days(
    inputs, warehouse
):
    run_ids = [f"r{n}" for n in range(9)]
    inputs.add("sync_runs", *map(run, run_ids), run("other day", **on(1)))
    responses = [
        response for run_id in run_ids for response in single_order_page(run_id)
    ]
    inputs.add("api_responses", *responses, *single_order_page("other day", **on(1)))
    run_daily_sales(inputs, warehouse)
    inputs.add("api_responses", *single_order_page("r0", 2), failed_page("r1"))

    with corrupt_day_partitions(warehouse, 1):
        run_daily_sales(inputs, warehouse, Selection(days=[DAY]))
        stored_run_ids = rows(
            SalesStore(warehouse).read("orders_raw", Selection(days=[DAY])), "run_id"
        )

    assert stored_run_ids == [(run_id,) for run_id in ["r0", "r0", *run_ids[2:]]]
    assert count_rows_on_disk(warehouse, "orders_raw") == 12


def test_stored_run_is_retained_after_its_responses_expire(inputs, warehouse):
    inputs.add("sync_runs", run("old"))
    responses_df = inputs.add("api_responses", *single_order_page("old"))
    run_daily_sales(inputs, warehouse)

    report = run_daily_sales(
        inputs.replacing(api_responses=responses_df.limit(0)), warehouse
    )

    assert rows(report, "ok", "units_sold") == [(True, 2)]


def test_superseded_folders_from_previous_process_are_listed_but_not_deleted(
    inputs, warehouse
):
    inputs.add("sync_runs", run("grows"))
    inputs.add("api_responses", *single_order_page("grows"))
    with mock.patch.object(filesystem, "_made", set()):
        run_daily_sales(inputs, warehouse)
    previous_folders = sorted(
        f"file:{path}" for path in Path(warehouse.folder).glob("*/*/revision=*")
    )
    inputs.add("api_responses", *single_order_page("grows", 2))

    run_daily_sales(inputs, warehouse)
    SalesStore(warehouse).tidy()

    assert warehouse.superseded_folders(earlier_commits=1) == []
    assert (
        warehouse.superseded_folders() == previous_folders
        and len(previous_folders) == 6
    )


def test_row_count_mismatch_with_run_totals_aborts_commit(inputs, warehouse):
    inputs.add("sync_runs", run("r"))
    inputs.add("api_responses", *single_order_page("r"))

    def build_with_duplicate_orders(*args):
        tables = build_tables(*args)
        return tables | {"orders_raw": tables["orders_raw"].union(tables["orders_raw"])}

    with mock.patch.object(daily_sales, "build_tables", build_with_duplicate_orders):
        with pytest.raises(RuntimeError, match="'orders_raw': 2.*'orders_raw': 1"):
            run_daily_sales(inputs, warehouse)

    assert not any(collect_tables(SalesStore(warehouse)).values())


def test_reply_lists_tables_with_failed_inserts(spark, inputs, warehouse):
    inputs.add("sync_runs", run("refused"), run("dry", dry=True))
    inputs.add(
        "api_responses", *single_order_page("refused"), *single_order_page("dry")
    )
    daily_agg_df = build_tables(SalesRuns.blank(spark), MARKETPLACES)[
        "orders_daily_agg"
    ]
    warehouse.table("orders_daily_agg").ensure(
        mark_required(daily_agg_df.schema, "filter_mode")
    )

    report = run_daily_sales(inputs, warehouse, replies=True)

    dry_run_reply, rejected_reply = (
        json.loads(reply) for _, reply in rows(report, "run_id", "reply")
    )
    assert dry_run_reply["bq"] == {"dry": True, **dict.fromkeys(SALES_TABLES)}
    assert dry_run_reply["bq_insert_failed_tables"] is None
    assert rejected_reply["bq_insert_failed_tables"] == ["orders_daily_agg"]
    assert list(rejected_reply["bq"]["orders_daily_agg"].values()) == [
        4,
        0,
        4,
        [],
        True,
    ]


def test_compaction_bounds_partitions_per_day_with_low_write_amplification():
    partitions, rows_rewritten = [], 0
    for revision in range(1000):
        partitions.append(RevisionPartition(f"{revision}", "day", {"runs": 1}))
        if to_compact := list(_select_partitions_to_compact(partitions, Retention())):
            row_count = sum(partition.current for partition in to_compact)
            partitions = [
                partition for partition in partitions if partition not in to_compact
            ]
            partitions.append(
                RevisionPartition(f"merged {revision}", "day", {"runs": row_count})
            )
            rows_rewritten += row_count
        assert len(partitions) <= Retention().max_parts_per_day

    assert rows_rewritten < 6 * 1000


@mock.patch("marketledger.streaming.runs.BatchLog", partial(BatchLog, fan_in=3))
def test_stream_keeps_storage_bounded_and_recovers_from_failure(
    spark, inputs, warehouse
):
    num_batches = 10
    warehouse_dir = Path(warehouse.folder)
    inputs.add("sync_runs", *[run(f"r{n}") for n in range(num_batches)])
    for n in range(num_batches):
        inputs.add(
            "api_responses",
            *single_order_page(f"r{n}"),
            *single_order_page(f"r{n // 3}", n + 2),
        )
    checkpoints_before = list_checkpoints(spark)

    def run_refresh():
        job = DailyRefresh(MARKETPLACES, warehouse, Retention(max_parts_per_day=2))
        job.run(
            follow(inputs, "sync_runs"),
            follow(inputs, "api_responses", bytes_per_batch=1),
        )
        return job

    def has_reached_failure_batch(*_):
        return (warehouse_dir / "stream_progress/daily_refresh/offsets/7").exists()

    with stopped_at(RevisionStore, "tidy", has_reached_failure_batch):
        run_refresh()
    job = run_refresh()

    for name, expected_df in build_tables(SalesRuns.read(inputs), MARKETPLACES).items():
        assert_results_equal(job.store.read(name), expected_df)
        assert len(list(warehouse_dir.glob(f"sales_revisions/{name}/*"))) <= 4
    assert (
        warehouse_dir / f"stream_progress/daily_refresh/commits/{num_batches - 1}"
    ).exists()
    assert len(list(warehouse_dir.glob("daily_refresh/order_pages/versions-*"))) <= 3
    assert list_checkpoints(spark) == checkpoints_before
