"""Tests for stock reports on a time series with gaps, duplicate rows and superseded runs."""

import pytest

from marketledger.queries import stock
from tests.builders import asin_row, day, stock_row
from tests.results import rows


@pytest.fixture
def report(spark, inputs):
    inputs.add(
        "stock_history",
        *[stock_row("a", 0, 5), stock_row("a", 0, 5), stock_row("a", 0, 9, None)],
        *[stock_row("b", 2, 99), stock_row("c", 2, 0, qty_inbound=4)],
        *[stock_row("d", 5, 0), stock_row("e", 6, 3)],
    )
    units_by_day = {-1: 1, 0: 7, 1: 2, 2: 1, 6: 2}
    sales = [
        asin_row(f"r{n}", 1, units=units, snapshot_date=day(n))
        for n, units in units_by_day.items()
    ]
    inputs.add("asin_daily_history", *sales, sales[1], asin_row("far", 1, scope="FE"))
    return lambda query: [row[3:] for row in rows(query(spark, inputs.folder))]


def test_missing_snapshots_do_not_end_stockout_period(report):
    assert report(stock.stockout_spells) == [(day(2), day(5), 2, day(6), True)]


def test_asof_join_uses_latest_stock_on_or_before_sales_date(report):
    assert [row[:4] for row in report(stock.sales_with_stock_asof)] == [
        (day(-1), 1, None, None),
        (day(0), 7, day(0), 10),
        (day(1), 2, day(0), 10),
        (day(2), 1, day(2), 0),
        (day(6), 2, day(6), 3),
    ]


def test_stock_flow_sums_sales_between_consecutive_snapshots(report):
    assert report(stock.stock_flow_reconciliation) == [
        (day(2), day(0), -10, 9, -1),
        (day(5), day(2), 0, 1, 1),
        (day(6), day(5), 3, 0, 3),
    ]


def test_lost_sales_use_only_observed_days(report):
    assert report(stock.lost_sales_estimate) == [(2, 2, 4.5, 1, 8)]


def test_only_us_pool_is_replenished_from_bulk_stock(report, inputs):
    us_stock_rows = [
        stock_row("f", 6, 1, inv_pool="US"),
        stock_row("g", 3, 4, inv_pool="US_AWD"),
    ]
    inputs.add("stock_history", *us_stock_rows)
    inputs.add("asin_daily_history", asin_row("us", 1, units=10, scope="NA"))

    assert report(stock.replenishment_proposal) == [(3, 11, 8, 0, 8), (1, 10, 9, 4, 5)]
