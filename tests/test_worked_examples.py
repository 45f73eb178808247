"""Tests for reports on small inputs with hand-calculated results. ``DAY`` is a Tuesday."""

from datetime import date
from decimal import Decimal

import pytest

from marketledger.queries.catalog import discover_queries
from tests.builders import (
    DAY,
    asin_row,
    at,
    api_call_row,
    country_row,
    day,
    item_row,
    items,
    line,
    mark,
    on,
    run,
    sighting,
    stock_row,
)
from tests.results import rows

MONDAY = day(-1)


@pytest.fixture
def result_of(spark, inputs):
    return lambda name, *columns: rows(
        discover_queries()[name](spark, inputs.folder), *columns
    )


def test_resolves_date_and_time_window_for_each_api_call(inputs, result_of):
    inputs.add(
        "trigger_log",
        api_call_row(1, scope="eu", date_param="2026/03/29 noon"),
        api_call_row(2, scope="NA", date_param="", called_at=at(3)),
        api_call_row(3, scope=" EU", date_param="2026-02-30"),
        api_call_row(4, "inventory", "uk"),
        api_call_row(5, "inventory", None),
        api_call_row(6, "preview"),
    )

    windows = result_of("resolve_call_windows")

    assert [row[1:5] for row in windows] == [
        ("EU", "EU", True, "Europe/Berlin"),
        ("NA", "NA", True, "America/Los_Angeles"),
        (" EU", " EU", False, "UTC"),
        ("UK", "EU", True, "Europe/London"),
        ("", "NA", False, "UTC"),
    ]
    assert [row[5:] for row in windows] == [
        (date(2026, 3, 29), "2026-03-28T23:00:00Z", "2026-03-29T22:00:00Z", 23, []),
        (day(-2), "2026-03-08T08:00:00Z", "2026-03-09T07:00:00Z", 23, []),
        (None, None, None, None, []),
        (DAY, None, None, None, ["UK"]),
        (DAY, None, None, None, []),
    ]


def test_finds_leading_trailing_and_interior_date_gaps(inputs, result_of):
    history_rows = [country_row("a", 1, units=0, **on(n)) for n in (0, 0, 1, 4, 5)]
    inputs.add(
        "daily_agg_history", *history_rows, country_row("b", 1, seller_id=2, **on(1))
    )

    assert result_of("missing_day_ranges") == [
        (1, "EU", day(2), day(3), 2),
        (2, "EU", DAY, DAY, 1),
        (2, "EU", day(2), day(5), 4),
    ]


def test_classifies_duplicate_item_keys_by_cause(inputs, result_of):
    inputs.add(
        "order_items_history",
        *[item_row("old", 1, "superseded"), item_row("a", 2, "null", None)] * 2,
        *[item_row("a", 2, "twice", "")] * 2,
        *[item_row(run_id, 2, "tied") for run_id in "aab"],
        *[
            item_row("a", 2, "two lines", raw_json_str=raw_json)
            for raw_json in ("{}", "{ }")
        ],
    )

    assert [(row[3], *row[7:]) for row in result_of("duplicate_item_keys")] == [
        ("tied", 3, 2, 1, "tied_runs"),
        ("twice", 2, 1, 1, "repeated_write"),
        ("two lines", 2, 1, 2, "separate_lines"),
    ]


def test_reconciles_country_units_with_asin_units(inputs, result_of):
    units_by_run = {"exceeds": 1, "match": 3, "none": 1, "short": 4, "zero": 0}
    country_rows = [
        country_row(run_id, 1, units=units) for run_id, units in units_by_run.items()
    ]
    inputs.add("daily_agg_history", *country_rows * 2, country_row("orphan", 1, "EU"))
    for run_id in ("exceeds", "match", "orphan", "short"):
        inputs.add(
            "asin_daily_history",
            *[asin_row(run_id, 1)] * 2,
            asin_row(run_id, 1, "P2", 2),
        )

    assert [row[2:] for row in result_of("asin_units_reconciliation")] == [
        (1, 3, "ASIN_EXCEEDS"),
        (3, 3, "MATCH"),
        (1, None, "NO_ASIN_ROWS"),
        (None, 3, "NO_COUNTRY_ROW"),
        (4, 3, "ASIN_SHORT"),
        (0, None, "MATCH"),
    ]


def test_reports_order_backlog_and_days_changed_after_processing(inputs, result_of):
    inputs.add(
        "order_feed",
        sighting("on time", updated_at=at(13)),
        *[sighting("cancels"), sighting("cancels", "CANCELLED", updated_at=at(15))],
        *[sighting("canceled", "Canceled", updated_at=at(hour)) for hour in (12, 14)],
        sighting("marked again", updated_at=at(16)),
        sighting("midnight", created_at=at(23)),
    )
    checkpoint_rows = map(
        mark, ["on time", "cancels", "canceled", "marked again", "midnight", "unknown"]
    )
    inputs.add(
        "orders_checkpoint", *checkpoint_rows, mark("marked again", processed_at=at(17))
    )

    assert result_of("unprocessed_order_backlog") == [
        (1, "EU", DAY, 4, 6, 0, 2),
        (1, "EU", day(1), 1, 0, 1, 0),
    ]
    assert result_of("days_needing_rerun") == [(1, "EU", DAY, 6, 2, 1, at(15))]


def test_computes_weekly_revenue_and_cancellation_rates(inputs, result_of):
    inputs.add(
        "order_feed",
        sighting("A", created_at=at(-25)),
        sighting("B", seller_id=2),
        sighting("sunday", created_at=at(-26), marketplace_id="X"),
        *[sighting("C"), sighting("C", "Canceled")],
        sighting("D", sales_channel="Webshop"),
    )
    price = {"item_price": {"amount": Decimal("2.50"), "currency": "EUR"}}
    inputs.add(
        "order_lines",
        *[line("A", "P1", 2, quantity_cancelled=5, **price)] * 2,
        *[
            line(order_id, "P1", units, **price)
            for order_id, units in zip("ABCDE", [None, 3, 4, -1, 9])
        ],
        line("sunday", ""),
    )

    assert result_of("revenue_by_country_week") == [
        (day(-8), "EU", "UNK", "UNKNOWN", 1, 1, 0, 1, 0),
        (MONDAY, "EU", "DE", "EUR", 2, 5, Decimal("7.50"), 0, 3.75),
    ]
    assert result_of("asin_cancellation_rates") == [("P1", 4, 1, 0.25, 2, 9, 6)]


def test_weekly_rollup_includes_country_scope_and_grand_totals(inputs, result_of):
    inputs.add(
        "daily_agg_history",
        country_row("sunday", 1, units=4, **on(-2)),
        *[
            country_row(run_id, 1, units=units, **on(-1))
            for run_id, units in zip("abb", [9, 5, 5])
        ],
        country_row("b", 1, "EU", 99, **on(-1)),
        country_row("idle", 1, "FR", 1, seller_id=2, orders_count=0),
        country_row("after a gap", 1, units=2, **on(13)),
    )

    rollup = result_of("sales_weekly_rollup")

    assert rollup[3:7] == [
        (MONDAY, "EU", "DE", 1, 5, 1, 4, 0.25),
        (MONDAY, "EU", "FR", 0, 1, 0, None, None),
        (MONDAY, "EU", "__ALL__", 1, 6, 1, 4, 0.5),
        (MONDAY, "__ALL__", "__ALL__", 1, 6, 1, 4, 0.5),
    ]
    assert [row[4:] for row in rollup[7:]] == [(2, 1, None, None)] * 3


def test_anomaly_detection_requires_two_weeks_of_history(inputs, result_of):
    units_by_seller = {
        1: [8] * 7 + [12] * 5 + [20, 21],
        2: [5] * 12 + [99],
        3: [9] * 12 + [4, 3],
    }
    for seller_id, daily_units in units_by_seller.items():
        daily_rows = [
            country_row("r", 1, units=units, **on(2 * n))
            for n, units in enumerate(daily_units)
        ]
        inputs.add(
            "daily_agg_history", *[row | {"seller_id": seller_id} for row in daily_rows]
        )

    assert result_of("sales_anomaly_days") == [
        (1, "EU", day(26), 21, 10, 2, pytest.approx(11 / 2.9652)),
        (3, "EU", day(26), 3, 9, 0, pytest.approx(-6 / 1.4826)),
    ]


def test_top_asins_break_ties_by_asin(inputs, result_of):
    tied_rows = [asin_row("b", 2, f"T{n:02}") for n in range(11)]
    top_asin_rows = [
        asin_row(f"s{n}", 1, "best", units, seller_id=n)
        for n, units in [(2, 9), (3, 0)]
    ]
    inputs.add(
        "asin_daily_history",
        *tied_rows * 2,
        *top_asin_rows,
        asin_row("a", 1, "superseded", 50),
    )
    inputs.add("asin_daily_history", asin_row("b", 2, "returned", -4))

    assert [row[3:] for row in result_of("top_asins_by_country")] == [
        (1, "best", 9, 2, 1, 0.45),
        *[(n + 2, f"T{n:02}", 1, 1, 1, 0.05) for n in range(9)],
    ]


def test_computes_sales_velocity_and_smoothed_demand(inputs, result_of):
    units_by_day = {0: 0, 1: 10, 8: 5, 29: 0}
    history_rows = [
        asin_row(f"r{n}", 1, units=units, **on(n)) for n, units in units_by_day.items()
    ]
    inputs.add(
        "asin_daily_history", *history_rows, asin_row("old", 0, units=99, **on(1))
    )

    velocity = [row[4:] for row in result_of("rolling_sales_velocity")]

    assert len(velocity) == 30
    assert [velocity[n] for n in (0, 7, 8, 28, 29)] == [
        (0, 0, 0, None),
        (0, 10, 10, 6),
        (5, 5, 15, 0),
        (0, 0, 15, 20),
        (0, 0, 5, 21),
    ]
    assert result_of("smoothed_demand")[0][3:] == pytest.approx((2, 9, 3, 3))


def test_days_of_cover_uses_four_week_lookback_from_latest_snapshot_per_pool(
    inputs, result_of
):
    stock_by_asin = {"covered": 14, "idle": 1, "low": 13, "out": 0}
    stock_rows = [
        stock_row("s", 0, units, asin) for asin, units in stock_by_asin.items()
    ]
    other_pool_rows = [
        stock_row("t", -1, 7, "low", seller_id=2),
        stock_row("u", 0, 5, inv_pool="US_AWD"),
    ]
    inputs.add(
        "stock_history",
        *stock_rows,
        *other_pool_rows,
        stock_row("older", -1, 9, "delisted"),
    )
    for n, units in {-29: 100, -28: 20, -1: 8, 0: 100}.items():
        sales_rows = [
            asin_row(f"r{n}", 1, asin, units, **on(n))
            for asin in ("covered", "low", "out")
        ]
        inputs.add(
            "asin_daily_history",
            *sales_rows,
            sales_rows[1] | {"seller_id": 2, "run_id": f"q{n}"},
        )

    assert [(row[2], *row[4:]) for row in result_of("days_of_cover")] == [
        ("covered", 14, 28, 14, "covered"),
        ("idle", 1, 0, None, "no_sales"),
        ("low", 13, 28, 13, "low"),
        ("out", 0, 28, 0, "out_of_stock"),
        ("low", 7, 120, pytest.approx(7 * 28 / 120), "low"),
    ]


def test_computes_stock_age_and_inventory_turnover(inputs, result_of):
    stock_by_day = {-1: 5, 0: -2, 1: 6, 3: 10, 5: 7, 6: 9}
    inputs.add(
        "stock_history",
        *[stock_row("s", n, units) for n, units in stock_by_day.items()],
    )
    inputs.add("stock_history", stock_row("s", 0, 3, "P2"), stock_row("s", 6, 2, "P2"))
    inputs.add(
        "asin_daily_history",
        asin_row("a", 1, "P1", 13, **on(2)),
        asin_row("b", 1, "P3"),
    )

    assert [row[2:] for row in result_of("stock_age_profile")] == [
        ("P1", day(1), day(6), 6, 3, 5, False),
        ("P1", day(3), day(6), 4, 4, 3, False),
        ("P1", day(6), day(6), 2, 2, 0, False),
        ("P2", DAY, day(6), 3, 2, 6, True),
    ]
    assert [row[2:] for row in result_of("inventory_turnover_job")] == [
        ("P1", MONDAY, 5, 4, 5.2, 7, 13, 2.5, 0.65),
        ("P1", day(6), 1, 1, 9, 9, 0, 0, 0),
        ("P2", MONDAY, 1, 1, 3, 3, 0, 0, 0),
        ("P2", day(6), 1, 1, 2, 2, 0, 0, 0),
        ("P3", MONDAY, 0, 0, None, None, 1, None, None),
    ]
