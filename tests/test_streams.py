"""Tests for streaming jobs with restarts, late-arriving data and mid-batch failures."""

import random
from pathlib import Path

from marketledger.operators.sales_runs import SalesRuns
from marketledger.operators.sales_tables import build_tables
from marketledger.operators.stock import (
    aggregate_daily_stock,
    stock_transitions,
    with_previous_observation,
)
from marketledger.plans.validation import SalesHistory, evaluate_daily_validity
from marketledger.plans.views import COUNTRY_VIEW, TOTAL_VIEW
from marketledger.sources.landing import (
    select_valid_responses,
    stream_json_lines,
    to_json_lines,
    write_json_lines,
)
from marketledger.sources.revisions import Revision
from marketledger.sources.tables import Table
from marketledger.sources.versioned_tables import KeyedTable
from marketledger.streaming import api_health, orders, sales, stock
from marketledger.streaming.runner import follow, replay, run_stream
from tests.builders import (
    DAY,
    MARKETPLACES,
    at,
    country_row,
    day,
    item,
    items,
    line,
    orders_response,
    mark,
    on,
    order,
    response,
    run,
    sighting,
    stock_row,
    stopped_at,
    corrupt_day_partitions,
)
from tests.results import assert_results_equal, rows


def fail_before_commit(table_name):
    return stopped_at(
        KeyedTable, "commit", lambda table, *_: table.path.endswith(table_name)
    )


def test_replay_splits_single_file_into_multiple_batches(inputs, warehouse):
    feed_df = inputs.add(
        "order_feed", *[sighting(f"O{number}") for number in range(10)]
    )
    batches = []

    run_stream(
        replay(inputs, "order_feed"),
        warehouse,
        "s",
        lambda df, _: batches.append(rows(df)),
    )

    assert len(batches) == 3
    assert sorted(row for batch in batches for row in batch) == rows(feed_df)


def test_late_pages_extend_or_retract_stored_run(spark, inputs, warehouse, tmp_path):
    inputs.add(
        "sync_runs",
        run("grows"),
        run("spoils", started_at=at(30)),
        run("dry", dry=True),
    )
    run_ids = ("grows", "spoils", "dry")
    landing_dir = str(tmp_path / "landing")
    responses_df = inputs.add(
        "api_responses",
        *[orders_response(run_id, order("A")) for run_id in run_ids],
        *[items(run_id, "A", item("P1", 2)) for run_id in run_ids],
        orders_response("grows", order("B"), page_no=2),
        items("grows", "B", item("P1", 5), page_no=2),
        response("spoils", "orders", "EU", None, page_no=2, http_status=503),
    )

    def refresh():
        job = sales.DailyRefresh(MARKETPLACES, warehouse)
        job.run(
            follow(inputs, "sync_runs"),
            select_valid_responses(stream_json_lines(spark, landing_dir)),
        )
        return job

    write_json_lines(to_json_lines(responses_df.filter("page_no = 1")), landing_dir)
    assert rows(refresh().current_days()) == [(1, "EU", DAY, "spoils", 1, 2)]

    write_json_lines(to_json_lines(responses_df), landing_dir)
    with stopped_at(Revision, "write", lambda _, table, df: table == "orders_raw"):
        refresh()
    job = refresh()

    assert rows(job.current_days()) == [(1, "EU", DAY, "grows", 2, 7)]
    valid_runs = SalesRuns.decode(
        inputs.read("sync_runs").filter("run_id = 'grows'"), responses_df
    )
    for table_name, expected_df in build_tables(valid_runs, MARKETPLACES).items():
        assert_results_equal(job.store.read(table_name), expected_df)


def test_late_registered_rerun_supersedes_stored_run_in_both_views(
    spark, inputs, warehouse
):
    history = [
        country_row("stored", 1, country, **on(n))
        for country in ("DE", "EU")
        for n in (0, -9)
    ]
    warehouse.copy_in("orders_daily_agg", inputs.add("daily_agg_history", *history))
    inputs.add("sync_runs", run("stored"), run("other day", **on(-5)))
    for run_id, partition in {
        "stored": on(0),
        "rerun": on(1),
        "other day": on(-5),
    }.items():
        responses = orders_response(run_id, order("A"), **partition), items(
            run_id, "A", item("P1", 7), **partition
        )
        inputs.add("api_responses", *responses)

    def refresh():
        job = sales.DailyRefresh(MARKETPLACES, warehouse)
        job.run(follow(inputs, "sync_runs"), follow(inputs, "api_responses"))

    def read_view(view):
        view_df = spark.table(view).filter("country IN ('DE', 'EU')")
        return [
            row[1:] for row in rows(view_df, "snapshot_date", "run_id", "units_sold")
        ]

    refresh()
    assert read_view(COUNTRY_VIEW) == [("stored", 1), ("other day", 7), ("stored", 1)]
    inputs.add("sync_runs", run("rerun"))
    with corrupt_day_partitions(warehouse, -9, -5):
        refresh()

    for view in (COUNTRY_VIEW, TOTAL_VIEW):
        assert read_view(view) == [("stored", 1), ("other day", 7), ("rerun", 7)]
    validity_df = evaluate_daily_validity(SalesHistory.of_warehouse(warehouse))
    assert rows(validity_df, "items_row_count", "sound") == [
        (None, True),
        (1, True),
        (1, True),
    ]


def test_older_version_is_counted_but_does_not_overwrite_latest(inputs, warehouse):
    def refresh_latest_sales():
        latest_df = sales.maintain_latest_country_sales(
            follow(inputs, "daily_agg_history"), warehouse
        )
        return rows(latest_df, "country", "run_id", "units_sold", "versions")

    inputs.add(
        "daily_agg_history",
        *[country_row("b", 2, country, 5) for country in ("DE", "FR", "EU")],
    )
    refresh_latest_sales()
    inputs.add("daily_agg_history", country_row("a", 1), country_row("b", 2, units=5))
    with fail_before_commit("latest_country_sales"):
        refresh_latest_sales()

    assert refresh_latest_sales() == [("DE", "b", 5, 2), ("FR", "b", 5, 1)]


def test_order_is_emitted_once_despite_arbitrarily_late_duplicates(inputs, warehouse):
    checkpoint_df = inputs.add(
        "orders_checkpoint", mark("done"), mark("A", snapshot_date=day(1))
    )

    def emit_orders():
        emitted_df = orders.emit_new_orders(
            follow(inputs, "order_feed"), checkpoint_df, MARKETPLACES, warehouse
        )
        return rows(emitted_df, "order_id", "snapshot_date")

    inputs.add("order_feed", *map(sighting, ["A", "A", "done", ""]))
    assert emit_orders() == [("A", DAY)]
    late_events = [
        sighting("A", received_at=at(days=400)),
        sighting("B", created_at=at(days=-400)),
    ]
    inputs.add("order_feed", *late_events)
    with stopped_at(Table, "_write"):
        emit_orders()

    assert emit_orders() == [("A", DAY), ("B", day(-400))]


def test_order_update_retracts_previous_counts(inputs, warehouse):
    def refresh_counts():
        counts_df = orders.maintain_live_order_counts(
            follow(inputs, "order_feed"), MARKETPLACES, warehouse
        )
        return [row[3:] for row in rows(counts_df)]

    inputs.add(
        "order_feed", sighting("A"), sighting("B"), sighting("C", marketplace_id="M-FR")
    )
    assert refresh_counts() == [("DE", 2, 0, 0), ("FR", 1, 0, 0)]
    inputs.add(
        "order_feed",
        sighting("A", "Canceled", sales_channel="Webshop", updated_at=at(13)),
        sighting("B", "Canceled", updated_at=at(11)),
        sighting("C", marketplace_id="M-IT"),
    )
    with fail_before_commit("live_order_counts"):
        refresh_counts()

    assert refresh_counts() == [("DE", 1, 1, 1), ("IT", 1, 0, 0)]


def test_small_order_batch_writes_one_file_per_day(inputs, warehouse):
    inputs.add(
        "order_feed",
        *[sighting(f"O{n}", created_at=at(days=n % 2)) for n in range(100)],
    )

    counts_df = orders.maintain_live_order_counts(
        follow(inputs, "order_feed"), MARKETPLACES, warehouse
    )

    assert rows(counts_df, "snapshot_date", "orders_count") == [(DAY, 50), (day(1), 50)]
    assert len(list(Path(warehouse.path("counted_orders")).rglob("*.parquet"))) == 2


def test_live_counts_handle_nulls_duplicates_and_batch_without_valid_orders(
    inputs, warehouse
):
    null_status_row = sighting("A", None)
    missing_key_rows = [sighting(None), sighting("B", marketplace_id="")]
    inputs.add(
        "order_feed",
        null_status_row,
        null_status_row,
        sighting("C", scope=None),
        *missing_key_rows,
    )
    inputs.add("order_feed", *missing_key_rows)
    inputs.add("order_feed", null_status_row, sighting("D", seller_id=None))

    counts_df = orders.maintain_live_order_counts(
        follow(inputs, "order_feed", 1), MARKETPLACES, warehouse
    )

    assert rows(counts_df) == [
        (None, "EU", DAY, "DE", 1, 0, 0),
        (1, None, DAY, "UNK", 1, 0, 0),
        (1, "EU", DAY, "DE", 1, 0, 0),
    ]


def test_earlier_order_event_shifts_one_hour_line_matching_window(inputs, warehouse):
    def refresh_matches():
        streams = follow(inputs, "order_feed"), follow(inputs, "order_lines")
        return rows(orders.match_orders_with_lines(*streams, warehouse))

    early_line = line("A", "P1", 2, received_at=at(9))
    inputs.add("order_feed", sighting("A"), sighting("bare"))
    inputs.add(
        "order_lines",
        early_line,
        line("A", "P1", 5, received_at=at(13)),
        line("B", "P1"),
    )
    assert refresh_matches() == [("A", at(), 1, 5, False), ("bare", at(), 0, 0, True)]
    inputs.add(
        "order_feed",
        sighting("A", received_at=at(10)),
        sighting("B", marketplace_id=None),
    )
    inputs.add(
        "order_lines",
        early_line,
        line("bare", "P1", received_at=at(13, microseconds=1)),
    )
    with fail_before_commit("orders_with_lines"):
        refresh_matches()

    assert refresh_matches() == [
        ("A", at(10), 1, 2, False),
        ("B", at(), 1, 1, False),
        ("bare", at(), 0, 0, True),
    ]


def test_response_is_counted_once_in_each_of_four_sliding_windows(inputs, warehouse):
    def refresh_error_rates():
        return rows(
            api_health.maintain_error_rates(follow(inputs, "api_responses"), warehouse)
        )

    def make_response(page, status, hours=12):
        return response("r", "fba", "DE", "", page, status, landed_at=at(hours))

    inputs.add(
        "api_responses",
        make_response(1, 429),
        make_response(2, 200),
        make_response(3, 200, hours=900),
    )
    refresh_error_rates()
    inputs.add(
        "api_responses",
        make_response(1, 429),
        make_response(4, None),
        make_response(5, 403),
    )

    windows = refresh_error_rates()

    assert len(windows) == 8
    window_starts = [at(minutes=minutes) for minutes in (-45, -30, -15, 0)]
    assert windows[:4] == [
        (start, "EU", "fba", 4, 3, 1, 1, 0.75) for start in window_starts
    ]


def test_newer_run_replaces_stock_events_for_its_day(inputs, warehouse):
    def refresh_events():
        events_df = stock.maintain_stock_transitions(
            follow(inputs, "stock_history"), warehouse
        )
        return [row[3:] for row in rows(events_df)]

    stock_by_run = {"a": 5, "b": 0, "c": 2, "d": 0}
    inputs.add(
        "stock_history",
        *[stock_row(r, n, stock_by_run[r]) for n, r in enumerate(stock_by_run)],
    )
    assert [event[1] for event in refresh_events()] == [
        "sold_out",
        "restocked",
        "sold_out",
    ]
    inputs.add(
        "stock_history", stock_row("newer", 1, 9, asin=None), stock_row("c", 2, 2)
    )
    with fail_before_commit("stock_transitions"):
        refresh_events()

    assert refresh_events() == [(day(3), "sold_out", day(2), 0, 4)]


def test_stock_events_do_not_depend_on_batch_boundaries(inputs, warehouse):
    rng = random.Random(11)
    entries = [
        stock_row(run_id, offset, rng.choice([0, 0, 3]), f"P{product}")
        for offset in range(10)
        for run_id in "ab"
        for product in rng.sample(range(12), 5)
    ]
    # Sort roughly by date so that later batches start in the middle of the history.
    entries.sort(
        key=lambda e: e["snapshot_date"].day + 2 * (e["run_id"] == "b") + rng.random()
    )
    for start in range(0, len(entries), 25):
        history_df = inputs.add("stock_history", *entries[start : start + 25])

    events_df = stock.maintain_stock_transitions(
        follow(inputs, "stock_history", 1), warehouse
    )

    assert_results_equal(
        events_df,
        stock_transitions(with_previous_observation(aggregate_daily_stock(history_df))),
    )


def test_incremental_load_does_not_read_earlier_day_partitions(inputs, warehouse):
    def ingest_days(*offsets):
        for n in offsets:
            arrival = {"received_at": at(12 + 24 * n)}
            inputs.add(
                "order_feed", sighting(f"O{n}", created_at=at(12 + 24 * n), **arrival)
            )
            inputs.add("order_lines", line(f"O{n}", "P1", **arrival))
            inputs.add("stock_history", stock_row("r", n, 4 - n))
        order_stream = follow(inputs, "order_feed")
        line_stream = follow(inputs, "order_lines")
        return (
            orders.maintain_live_order_counts(order_stream, MARKETPLACES, warehouse),
            orders.match_orders_with_lines(order_stream, line_stream, warehouse),
            stock.maintain_stock_transitions(
                follow(inputs, "stock_history"), warehouse
            ),
        )

    ingest_days(0, 1, 2, 3)
    with corrupt_day_partitions(warehouse, 0, 1, 2, 3):
        counts_df, matches_df, events_df = ingest_days(4)

    assert rows(counts_df, "snapshot_date", "orders_count") == [
        (day(n), 1) for n in range(5)
    ]
    assert rows(matches_df, "timely_lines") == [(1,)] * 5
    assert rows(events_df) == [(1, "DE", "P1", day(4), "sold_out", day(3), 0, 1)]


def test_order_moving_between_day_partitions_is_counted_once(inputs, warehouse):
    for updated_hour, created_hour in enumerate([12, 60, 12, 84]):
        inputs.add(
            "order_feed",
            sighting("A", created_at=at(created_hour), updated_at=at(updated_hour)),
        )

    counts_df = orders.maintain_live_order_counts(
        follow(inputs, "order_feed", 1), MARKETPLACES, warehouse
    )

    assert rows(counts_df, "snapshot_date", "orders_count") == [(day(3), 1)]
