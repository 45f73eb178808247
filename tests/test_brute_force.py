"""Tests of distributed operators against brute-force reference implementations."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from unittest import mock
from zoneinfo import ZoneInfo

import pytest

from marketledger.operators import (
    baskets,
    calls,
    graphs,
    product_families,
    sales_reports,
)
from marketledger.operators.order_feed import current_orders, build_status_periods
from marketledger.session import materialize
from tests.builders import MARKETPLACES, asin_row, at, api_call_row, line, sighting
from tests.results import rows


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.mark.parametrize("min_orders, large_basket", [(3, 3), (4, 1), (1, 16)])
def test_pair_counts_are_exact_across_pruning_thresholds(
    inputs, dice, min_orders, large_basket
):
    products = [f"P{number}" for number in range(40)]
    sizes = [40, 30, 30, 12, 12, 12, *[dice.randint(1, 5) for _ in range(30)]]
    asins_by_order = {
        f"O{n}": dice.sample(products, size) for n, size in enumerate(sizes)
    }
    feed = inputs.add(
        "order_feed", *map(sighting, asins_by_order), sighting("void", "Canceled")
    )
    lines = [
        line(order_id, asin)
        for order_id, asins in asins_by_order.items()
        for asin in asins
    ]
    noise = [
        line("O1", None),
        line("O1", ""),
        line("O0", "P0"),
        line("void", "P0"),
        line("?", "P0"),
    ]
    items = baskets.get_basket_items(
        current_orders(feed), inputs.add("order_lines", *lines, *noise)
    )

    actual = rows(baskets.find_frequent_pairs(items, min_orders, large_basket))

    support = Counter(asin for asins in asins_by_order.values() for asin in asins)
    pair_counts = Counter(
        pair
        for asins in asins_by_order.values()
        for pair in itertools.combinations(sorted(asins), 2)
    )
    assert actual == [
        (
            a,
            b,
            n,
            support[a],
            support[b],
            pytest.approx(n * len(sizes) / support[a] / support[b]),
        )
        for (a, b), n in sorted(pair_counts.items())
        if n >= min_orders
    ]


def test_large_baskets_are_not_exploded_into_all_pairs(spark):
    # Generating all pairs would produce 2.5 billion rows and hang the test.
    products = spark.range(50_000).selectExpr("string(id) AS asin", "id")
    items = products.selectExpr(
        "explode(array('huge', 'vast', string(id DIV 2))) AS amazon_order_id", "asin"
    )

    assert baskets.find_frequent_pairs(items).count() == 25_000


def test_families_include_all_transitively_linked_asins(inputs, dice):
    names = [f"P{number:03d}" for number in range(400)]
    dice.shuffle(names)
    chain = [(1, f"link {n}", names[n + step]) for n in range(200) for step in (0, 1)]
    star = [(2, "link 0", name) for name in names[210:260]]
    skus = ["a", "A", "a ", "", None, *"bcdefghijklmnopqrstuvw"]
    sampled = [
        (dice.randint(3, 6), dice.choice(skus), dice.choice(names[260:]))
        for _ in range(130)
    ]
    listings = chain + star + sampled
    lines = [
        line("O", asin, seller_id=seller, seller_sku=sku)
        for seller, sku, asin in listings
    ]
    missing_asin_lines = [line("O", asin, seller_sku="link 0") for asin in (None, "")]
    lines_df = inputs.add("order_lines", *lines, *lines[:9], *missing_asin_lines)

    actual = rows(product_families.build_asin_families(lines_df))

    family_by_asin = {asin: {asin} for _, _, asin in listings}
    sku_asins = defaultdict(set)
    for seller, sku, asin in listings:
        if sku:
            sku_asins[seller, sku].add(asin)
    for asins in sku_asins.values():
        merged = set().union(*[family_by_asin[asin] for asin in asins])
        family_by_asin.update(dict.fromkeys(merged, merged))
    assert actual == [
        (
            asin,
            min(members),
            len(members),
            sum(asins <= members for asins in sku_asins.values()),
        )
        for asin, members in sorted(family_by_asin.items())
    ]


def test_star_and_chain_components_converge_in_logarithmic_iterations(spark):
    edges = spark.range(1, 100_000).selectExpr(
        "stack(2, 'hub', concat('leaf', id), string(id - 1), string(id))"
    )

    with mock.patch.object(graphs, "materialize", wraps=materialize) as materialize_spy:
        sizes = graphs.connected_components(edges).groupBy("label").count()

    assert rows(sizes, "count") == [(100_000,), (100_000,)]
    assert materialize_spy.call_count <= 1 + 2 * math.log2(100_000)


def test_unlinked_products_form_singleton_families(inputs):
    lines = inputs.add("order_lines", line("O", "P1", seller_sku="a"), line("O", "P2"))

    assert rows(product_families.build_asin_families(lines)) == [
        ("P1", "P1", 1, 1),
        ("P2", "P2", 1, 0),
    ]


def test_status_periods_merge_across_hour_boundaries(inputs, dice):
    statuses = ["Shipped"] * 8 + ["Shipped ", "shipped", None, "\t"]
    feed = [
        sighting(
            order_id,
            dice.choice(statuses),
            updated_at=at(minutes=10 * dice.randrange(200)),
        )
        for order_id in ["A"] * 300 + ["B"] * 20 + ["C", "", None]
    ]

    actual = rows(build_status_periods(inputs.add("order_feed", *feed)))

    expected = []
    for order_id in "ABC":
        status_at = {
            row["updated_at"]: (row["order_status"] or "").strip() or "UNKNOWN"
            for row in feed
            if row["amazon_order_id"] == order_id
        }
        starts = [
            next(group)
            for _, group in itertools.groupby(sorted(status_at), status_at.get)
        ]
        for period_no, (start, end) in enumerate(
            itertools.pairwise([*starts, None]), start=1
        ):
            expected.append(
                (order_id, period_no, status_at[start], start, end, end is None)
            )
    assert actual == expected


def test_preview_counts_are_exact_for_any_start_across_dst_change(inputs, dice):
    def random_ts():
        return at(
            days=17,
            minutes=100 * dice.randrange(60),
            seconds=dice.choice([0, 0, 70, 70.5]),
        )

    midnight = at(23, days=18)
    marketplace_ids = ["M-DE", "M-DE", "M-FR", "M-UK", "other"]
    feed = [
        sighting(
            f"O{n}",
            created_at=ts,
            marketplace_id=dice.choice(marketplace_ids),
            scope="NA",
        )
        for n, ts in enumerate([midnight] * 3 + [random_ts() for _ in range(400)])
    ]
    starts = [None, midnight, at(days=99), *[random_ts() for _ in range(60)]]
    requests = [
        api_call_row(n, "preview", "eu", created_after=start, called_at=random_ts())
        for n, start in enumerate(starts)
    ]
    log = inputs.add(
        "trigger_log",
        *requests,
        api_call_row(98, "preview", " EU"),
        api_call_row(99, "preview", None),
    )
    orders = current_orders(
        inputs.add("order_feed", *feed, sighting("foreign", seller_id=2))
    )

    actual = rows(calls.preview_orders(log, orders, MARKETPLACES))

    expected = []
    for request in requests:
        day_start = datetime.combine(
            request["called_at"].date(), time(), ZoneInfo("Europe/Berlin")
        )
        start, end = request["created_after"] or day_start, day_start + timedelta(
            days=1
        )
        ids = [
            row["amazon_order_id"]
            for row in feed
            if row["marketplace_id"] in ("M-DE", "M-FR")
            and start <= row["created_at"] < end
        ]
        expected.append((request["call_id"], True, start, end, len(ids), ids[:5]))
    assert actual == expected + [
        (call_id, False, None, None, None, None) for call_id in (98, 99)
    ]


def test_abc_ranks_are_consecutive_across_partitions_and_ties(spark, inputs, dice):
    units = {f"P{n}": dice.choice([0, 1, 1, 1, 2, 50]) for n in range(300)}
    sales = inputs.add(
        "asin_daily_history",
        *[asin_row("r", 1, asin, sold) for asin, sold in units.items()],
        *[asin_row("s", 1, f"Q{sold}", sold, scope="UK") for sold in (80, 15, 5)],
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = rows(
            sales_reports.assign_abc_classes(sales),
            "scope",
            "sales_rank",
            "asin",
            "abc_class",
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    ranked = sorted(filter(units.get, units), key=lambda asin: (-units[asin], asin))
    expected = []
    for rank, asin in enumerate(ranked, start=1):
        prior_share = sum(map(units.get, ranked[: rank - 1])) / sum(units.values())
        expected.append(
            (
                "EU",
                rank,
                asin,
                "A" if prior_share < 0.8 else "B" if prior_share < 0.95 else "C",
            )
        )
    assert actual == expected + [
        ("UK", 1, "Q80", "A"),
        ("UK", 2, "Q15", "B"),
        ("UK", 3, "Q5", "C"),
    ]
