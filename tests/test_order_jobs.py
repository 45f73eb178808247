"""Tests for jobs over typed orders: fact loads, backfills and the current orders table."""

from decimal import Decimal
from unittest import mock

import pytest

from marketledger.plans import backfill, restatement
from marketledger.plans.current_state import current_orders_table, merge_order_delivery
from marketledger.plans.order_facts import load_order_facts
from marketledger.plans.restatement import restate_changed_days, restated_days
from marketledger.session import materialize
from marketledger.sources.inputs import Selection
from marketledger.sources.tables import Table
from marketledger.sources.versioned_tables import BatchLog
from tests.builders import DAY, at, day, line, mark, sighting, stopped_at
from tests.results import assert_results_equal, rows


def price(amount, currency="EUR"):
    return {"item_price": {"amount": amount and Decimal(amount), "currency": currency}}


def test_crash_before_checkpoint_does_not_lose_or_duplicate_facts(inputs, warehouse):
    inputs.add("order_feed", *map(sighting, ["done", "new", "bare", None]))
    inputs.add(
        "orders_checkpoint",
        mark("done"),
        mark("done"),
        mark("new", snapshot_date=day(1)),
    )
    duplicate_line = line("new", "P1", 2, **price("1.50"))
    mixed_currency_lines = [
        line("new", "P2", None, **price(None)),
        line("new", "P2", **price(None, "GBP")),
    ]
    other_lines = [
        line("new", "P1", **price("1", None)),
        line("new", ""),
        line("done", "P1"),
    ]
    inputs.add(
        "order_lines",
        duplicate_line,
        duplicate_line,
        *mixed_currency_lines,
        *other_lines,
    )
    with stopped_at(Table, "append"):
        load_order_facts(inputs, warehouse)
    inputs.add("order_feed", sighting("late", "Canceled", scope="UK"))
    inputs.add("order_lines", line("late", "P1"))

    assert rows(load_order_facts(inputs, warehouse), "order_id") == [("late",)]
    assert rows(load_order_facts(inputs, warehouse)) == []

    facts_df = warehouse.table("order_asin_facts").read()
    value_columns = ["ordered_units", "item_revenue", "currency"]
    assert rows(facts_df, "order_id", "asin", "region", *value_columns) == [
        ("late", "P1", "EU", 1, None, None),
        ("new", "P1", "EU", 3, Decimal("2.50"), "EUR"),
        ("new", "P2", "EU", 1, None, None),
    ]
    checkpointed_ids = [
        order_id
        for (order_id,) in rows(warehouse.table("orders_checkpoint").read(), "order_id")
    ]
    assert checkpointed_ids == ["bare", "done", "done", "late", "new", "new"]


def test_revenue_overflow_fails_fact_load_before_checkpoint(inputs, warehouse):
    inputs.add("order_feed", sighting("A"))
    inputs.add("orders_checkpoint")
    inputs.add("order_lines", *[line("A", "P1", **price("9" * 16)) for _ in range(2)])

    with pytest.raises(Exception, match="too large"):
        load_order_facts(inputs, warehouse)

    assert not warehouse.table("orders_checkpoint").has_files()


def test_restarted_backfill_keeps_original_ingestion_timestamp(inputs, warehouse):
    inputs.add(
        "order_feed", *[sighting(f"O{n}", created_at=at(24 * n)) for n in range(4)]
    )
    inputs.add("order_lines", *[line(f"O{n}", "P1", n) for n in range(4)])
    partition_filter = Selection(first_day=day(1), last_day=day(2))
    original_write = Table._write
    with mock.patch.object(
        Table, "_write", lambda table, df: original_write(table, df.limit(1))
    ):
        backfill.backfill_asin_sales(
            inputs, warehouse, "fill", partition_filter, now=at(100)
        )

    backfill.backfill_asin_sales(
        inputs, warehouse, "fill", partition_filter, now=at(200)
    )

    stored_df = warehouse.table("sales_asin_daily").read()
    assert rows(stored_df, "run_id", "snapshot_date", "ingested_at", "units_sold") == [
        ("fill", day(1), at(100), 1),
        ("fill", day(2), at(100), 2),
    ]


def test_country_backfill_aggregates_by_created_and_updated_date(inputs, warehouse):
    uk_fields = {"scope": "UK", "marketplace_id": "M-UK"}
    inputs.add(
        "order_feed",
        sighting("A", updated_at=at(30), **uk_fields),
        sighting("B", "Canceled", scope="UK"),
        sighting("C", scope="FE", created_at=at(23.5), updated_at=at(23.5)),
    )
    inputs.add("order_lines", line("A", None, 3, quantity_cancelled=1))

    stored_df = backfill.backfill_country_sales(inputs, warehouse, "fill")

    assert rows(
        stored_df, "filter_mode", "country_code", "snapshot_date", "units_sold"
    ) == [
        ("Created", "UK", DAY, 2),
        ("Created", "UNK", DAY, 0),
        ("LastUpdated", "UK", DAY, 0),
        ("LastUpdated", "UK", day(1), 2),
        ("LastUpdated", "UNK", DAY, 0),
    ]


@pytest.mark.parametrize(
    "fill", [backfill.backfill_asin_sales, backfill.backfill_country_sales]
)
def test_partial_backfill_matches_filtered_full_backfill(inputs, warehouse, fill):
    hours = range(-30, 60, 5)
    marketplace_by_scope = {"EU": "M-DE", "NA": "M-US"}
    feed_rows = [
        sighting(
            f"{scope}{n}", scope=scope, marketplace_id=marketplace_id, created_at=at(n)
        )
        for scope, marketplace_id in marketplace_by_scope.items()
        for n in hours
    ]
    feed_rows += [
        sighting("moves"),
        sighting("moves", created_at=at(500), updated_at=at(500)),
    ]
    feed_rows += [sighting("old", created_at=at(-500))]
    inputs.add("order_feed", *feed_rows)
    inputs.add(
        "order_lines", *[line(row["amazon_order_id"], "P1") for row in feed_rows]
    )
    partition_filter = Selection(days=[DAY])
    metadata_columns = ["run_id", "ingested_at"]

    partial_df = fill(inputs, warehouse, "part", partition_filter)
    full_df = fill(inputs, warehouse, "whole")

    assert_results_equal(
        partial_df.drop(*metadata_columns),
        partition_filter.apply(full_df).drop(*metadata_columns),
    )


def test_restates_only_changed_days_exactly_once(inputs, warehouse):
    late_arrival = {"received_at": at(100)}
    earlier_day = {"created_at": at(-100)}
    inputs.add(
        "order_feed",
        *[sighting("A"), sighting("bare"), sighting("same", **earlier_day)],
        sighting("A", created_at=at(36), updated_at=at(40), **late_arrival),
        sighting("bare", "Canceled", updated_at=at(40), **late_arrival),
        sighting("same", "Pending", **earlier_day, **late_arrival),
    )
    inputs.add(
        "order_lines",
        *[line("A", "P1", 2)] * 2,
        line("A", "P1", 3, received_at=at(200)),
    )
    restate_changed_days(inputs, warehouse, at(100))
    with stopped_at(BatchLog, "commit"):
        restate_changed_days(inputs, warehouse, at(101))

    for cutoff in (None, None, at(101)):
        restate_changed_days(inputs, warehouse, cutoff)

    assert [(row[0], *row[3:]) for row in rows(restated_days(warehouse).read())] == [
        (1, day(-5), 1, 0, 1, 0),
        (1, DAY, 2, 2, 2, 2),
        (2, DAY, 0, 0, -2, -2),
        (2, day(1), 1, 2, 1, 2),
        (3, day(1), 1, 5, 0, 3),
    ]


@mock.patch("marketledger.sources.order_index.MAX_PUSHED_IDS", 0)
def test_restatement_scans_feed_once_to_compute_metrics(inputs, warehouse):
    inputs.add("order_feed", sighting("A"), sighting("B", received_at=at(100)))
    inputs.add("order_lines", line("A", "P1", 2))
    feed_scan_counts = []

    def count_scans_and_materialize(df):
        df.collect()
        plan = (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )
        scans = [node for node in plan.splitlines() if "FileScan" in node]
        feed_scan_counts.append(sum("marketplace_id" in scan for scan in scans))
        return materialize(df)

    with mock.patch.object(restatement, "materialize", count_scans_and_materialize):
        for cutoff in (at(50), None):
            restate_changed_days(inputs, warehouse, cutoff)

    # Only the second load needs an extra scan to find the affected days.
    assert feed_scan_counts == [1, 1, 1]
    assert rows(restated_days(warehouse).read(), "orders_count", "units_sold") == [
        (1, 2),
        (2, 2),
    ]


def test_restatement_skips_null_keys_and_deduplicates_rows(inputs, warehouse):
    for order_id, arrival in {
        "A": {"received_at": at()},
        "B": {"received_at": at(100)},
    }.items():
        keys = ["seller_id", "scope", "created_at", "marketplace_id"]
        null_key_rows = [
            sighting(f"{order_id} without {key}", **{key: None}, **arrival)
            for key in keys
        ]
        missing_id_rows = [sighting(missing_id, **arrival) for missing_id in (None, "")]
        canceled = sighting(f"{order_id} canceled", "Canceled", seller_id=2, **arrival)
        inputs.add(
            "order_feed",
            *[sighting(order_id, None, **arrival)] * 2,
            *null_key_rows,
            *missing_id_rows,
            canceled,
        )
        orphan_lines = [
            line(row["amazon_order_id"], "P1", 9, **arrival)
            for row in [*null_key_rows, *missing_id_rows]
        ]
        null_id_line = line(order_id, "P1", 2, order_item_id=None, **arrival)
        inputs.add(
            "order_lines",
            null_id_line,
            null_id_line,
            line(order_id, "", None, **arrival),
            *orphan_lines,
        )

    for cutoff in (at(50), None, at(200)):
        restate_changed_days(inputs, warehouse, cutoff)

    assert rows(restated_days(warehouse).read()) == [
        (1, 1, "EU", DAY, 1, 2, 1, 2),
        (2, 1, "EU", DAY, 2, 4, 1, 2),
    ]


def test_findings_report_all_issues_per_order_and_line(inputs, warehouse):
    inputs.add(
        "order_feed",
        sighting("A", marketplace_id="M-UK"),
        sighting("B", marketplace_id=""),
    )
    inputs.add(
        "order_lines", *[line("B", "", None, quantity_cancelled=1, seller_id=2)] * 2
    )

    counts_df = backfill.check_order_lines(inputs, warehouse)

    assert {affected for _, _, affected in rows(counts_df)} == {1}
    findings_df = warehouse.table("order_findings").read()
    assert rows(findings_df, "seller_id", "amazon_order_id", "issue") == [
        (1, "A", "order_without_lines"),
        (1, "A", "unknown_marketplace"),
        (1, "B", "keyless_order_row"),
        (2, "B", "line_without_asin"),
        (2, "B", "line_without_order"),
        (2, "B", "over_cancelled"),
        (2, "B", "quantity_missing"),
    ]


def test_out_of_order_update_does_not_overwrite_newer_state(inputs, warehouse):
    feed_df = inputs.add(
        "order_feed",
        sighting("A", None, seq=1, updated_at=at(15), received_at=at(16)),
        sighting("A", "Pending", seq=2, updated_at=at(13), received_at=at(14)),
        sighting("B", seq=3),
        sighting("", seq=4),
    )
    table = current_orders_table(warehouse)
    merge_order_delivery(feed_df.filter("seq = 1"), warehouse)
    with stopped_at(BatchLog, "_write"):
        merge_order_delivery(feed_df.filter("seq > 1"), warehouse)
    assert rows(table.read(), "amazon_order_id", "first_received_at") == [("A", at(16))]

    with mock.patch.object(
        BatchLog, "_scan", side_effect=AssertionError("read stored rows")
    ):
        merge_order_delivery(feed_df.filter("seq > 1"), warehouse)
        merge_order_delivery(feed_df, warehouse)

    current_rows = rows(
        table.read(), "amazon_order_id", "order_status", "first_received_at"
    )
    assert current_rows == [("A", None, at(14)), ("B", "Shipped", at())]
    assert rows(warehouse.table("keyless_order_rows").read(), "seq") == [(4,)]
