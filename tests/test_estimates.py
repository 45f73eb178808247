"""Tests of sketch-based estimates against exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

from marketledger.plans.active_products import refresh_active_products
from marketledger.queries import sales_reports
from marketledger.sources.inputs import Selection
from tests.builders import asin_row, at, day, line, sighting
from tests.results import rows


def test_active_product_estimates_are_within_five_percent(spark, inputs):
    rng = random.Random(1)
    sizes = {0: 6000, 1: 3, 2: 4000, 6: 1, 7: 500, 20: 2}
    sold_by_day = {
        offset: set(rng.sample(range(9000), size)) for offset, size in sizes.items()
    }
    current = [
        asin_row(
            f"r{offset}-{seller}",
            2,
            f"P{n}",
            snapshot_date=day(offset),
            seller_id=seller,
        )
        for offset, products in sold_by_day.items()
        for n in products
        for seller in (1, 2)
    ]
    ignored = [
        asin_row("old", 1, "gone"),
        asin_row("zero", 2, units=0, snapshot_date=day(3)),
    ]
    inputs.add("asin_daily_history", *current, *current[:50], *ignored)

    estimates = rows(sales_reports.approx_active_asins(spark, inputs.folder))

    assert [row[2:4] for row in estimates] == [
        (day(n), 2 * size) for n, size in sizes.items()
    ]
    for offset, (*_, day_estimate, week_estimate) in zip(sizes, estimates):
        week_products = set().union(
            *[sold_by_day.get(offset - lag, ()) for lag in range(7)]
        )
        for estimate, exact in (
            (day_estimate, sizes[offset]),
            (week_estimate, len(week_products)),
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_refresh_overwrites_selected_days_and_reuses_stored_sketches(inputs, warehouse):
    inputs.add(
        "asin_daily_history",
        *[asin_row(f"r{n}", 1, f"P{n}", snapshot_date=day(n)) for n in (0, 1)],
    )
    refresh_active_products(inputs, warehouse)
    inputs.add(
        "asin_daily_history",
        asin_row("unselected", 2, units=0),
        asin_row("withdrawn", 2, units=0, snapshot_date=day(1)),
        asin_row("new", 2, "P2", snapshot_date=day(2)),
    )

    estimates = refresh_active_products(inputs, warehouse, Selection(first_day=day(1)))

    assert rows(estimates, "snapshot_date", "asins_day", "asins_7d") == [(day(2), 1, 2)]


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, inputs):
    rng = random.Random(2)
    delays = sorted(int(rng.expovariate(1e-4)) - 100 for _ in range(30_000))
    feed = [
        sighting("A", None, received_at=at(seconds=delay + 0.5)) for delay in delays
    ]
    for part in range(3):
        inputs.add("order_feed", *feed[part::3])
    inputs.add(
        "order_feed",
        sighting("B", "CANCELED", received_at=at(seconds=-0.5)),
        sighting(""),
    )

    non_canceled, canceled = rows(
        sales_reports.approx_order_change_delays(spark, inputs.folder)
    )

    assert canceled == ("EU", True, 1, -1, -1, -1, -1)
    assert (non_canceled[2], non_canceled[6]) == (len(delays), delays[-1])
    for q, estimate in zip((0.5, 0.9, 0.99), non_canceled[3:6]):
        lower_rank = bisect_left(delays, estimate)
        upper_rank = bisect_right(delays, estimate)
        assert lower_rank < upper_rank
        assert lower_rank <= (q + 0.002) * len(delays) and upper_rank >= (
            q - 0.002
        ) * len(delays)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, inputs):
    counts = Counter({"hot": 20_000, "just heavy": 300, "just light": 239})
    counts.update(f"rare {n}" for n in range(60_000 - counts.total()))
    lines = [line("O", asin) for asin in counts.elements()]
    inputs.add("order_lines", *lines[:45_000])
    inputs.add(
        "order_lines", *lines[45_000:], *[line("O", asin) for asin in ("", None) * 500]
    )

    actual = rows(sales_reports.approx_heavy_asins(spark, inputs.folder))

    assert [(asin, total) for asin, _, total in actual] == [
        ("hot", 60_000),
        ("just heavy", 60_000),
    ]
    assert all(abs(estimate - counts[asin]) <= 60 for asin, estimate, _ in actual)
