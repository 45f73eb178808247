"""Tests for sales history repair: duplicate writes, missing totals and days that need a rerun."""

import pytest
from pyspark.sql import functions as F

from marketledger.operators.history_repair import without_repeated_writes
from marketledger.operators.skew import repeat_rows
from marketledger.plans.history_repair import RepairedHistory, repair_history
from marketledger.plans.validation import SalesHistory
from marketledger.sources.tables import Table
from tests.builders import MARKETPLACES, asin_row, country_row, item_row, stopped_at
from tests.results import assert_results_equal, make_df, rows

ALL_COUNTRY_CODES = ["DE", "FR", "IT", "EU"]


@pytest.fixture
def damaged(inputs):
    def make_country_rows(run_id, hour, country_codes, seller_id, **overrides):
        return [
            country_row(run_id, hour, code, seller_id=seller_id, **overrides)
            for code in country_codes
        ]

    shared_fields = {"filter_mode": "Created", "excluded_canceled_orders": 4}
    inputs.add(
        "daily_agg_history",
        *make_country_rows("twice", 1, ALL_COUNTRY_CODES * 2, 1),
        *make_country_rows(
            "no total", 1, ["DE", "DE", "FR", "IT", "UNK"], 2, units=5, **shared_fields
        ),
        *make_country_rows("superseded", 1, ["DE"], 3),
        *make_country_rows("short", 2, ["FR"], 3, units=0),
        *make_country_rows("no products", 1, ALL_COUNTRY_CODES, 4),
    )
    asin_rows = *[asin_row("twice", 1)] * 2, asin_row("no total", 1, seller_id=2)
    inputs.add("asin_daily_history", *asin_rows)
    inputs.add(
        "order_items_history",
        *[item_row("twice", 1, order_id, None) for order_id in "AAB"] * 2,
        item_row("only items", 1, scope="UK"),
    )
    return SalesHistory.of_inputs(inputs)


def test_repair_fixes_table_copies_and_reports_remaining_failures(damaged, warehouse):
    repaired = repair_history(damaged, MARKETPLACES, warehouse)

    assert [(run[0], *run[5:]) for run in rows(repaired.runs)] == [
        ("no products", 0, 0, 0, [], None, None, True),
        ("no total", 1, 0, 0, [], 4, 20, False),
        ("only items", 0, 0, 0, ["UK"], None, None, True),
        ("short", 0, 0, 0, ["DE", "IT"], None, None, True),
        ("superseded", 0, 0, 0, ["FR", "IT"], None, None, False),
        ("twice", 4, 1, 3, [], None, None, False),
    ]
    total_df = repaired.history.daily_agg.filter(
        "run_id = 'no total' AND country_code = 'EU'"
    )
    assert [row[6:] for row in rows(total_df)] == [
        ("__ALL__", 4, 20, "Created", 4, None)
    ]
    items_df = repaired.history.items.filter("run_id = 'twice'")
    assert rows(items_df, "amazon_order_id") == [("A",), ("A",), ("B",)]
    removed_df = repaired.removed_rows.filter("table_name = 'order_items_history'")
    assert_results_equal(
        repaired.history.items.union(removed_df.select(items_df.columns)), damaged.items
    )
    assert rows(repaired.findings, "seller_id", "scope", "failed_checks") == [
        (1, "EU", ["item_keys"]),
        (3, "EU", ["total_row", "total_view"]),
    ]


def test_repair_is_atomic_and_idempotent(damaged, warehouse):
    with stopped_at(Table, "append", lambda table, _: table.name == "removed_rows"):
        repair_history(damaged, MARKETPLACES, warehouse)
    with pytest.raises(FileNotFoundError):
        RepairedHistory.of(warehouse)

    first = repair_history(damaged, MARKETPLACES, warehouse)
    second = repair_history(first.history, MARKETPLACES, warehouse)

    assert first.removed_rows.count() == 9 and second.removed_rows.isEmpty()
    assert second.runs.filter("restored_orders IS NOT NULL").isEmpty()
    for table in ("items", "asin_daily", "daily_agg"):
        assert_results_equal(
            getattr(second.history, table), getattr(first.history, table)
        )


def test_deduplication_divides_duplicate_counts_by_their_gcd(inputs):
    duplicate_counts = {"sixfold": [12, 18, 30], "coprime": [6, 10, 15], "alone": [7]}
    item_rows = [
        item_row(run_id, 1, f"O{n}")
        for run_id, counts in duplicate_counts.items()
        for n, count in enumerate(counts)
        for _ in range(count)
    ]
    # These two rows cause a hash collision because Spark's hash ignores the position of nulls.
    item_rows += [
        item_row("hash", 1),
        item_row("hash", 1, seller_sku="DE", country=None),
    ]

    deduplicated_df = without_repeated_writes(
        inputs.add("order_items_history", *item_rows)
    ).kept

    counts = rows(deduplicated_df.groupBy("run_id", "amazon_order_id").count())
    assert [count for *_, count in counts] == [1, 6, 10, 15, 2, 2, 3, 5]


def test_repeat_rows_distributes_skewed_row_across_partitions(spark):
    counts_df = make_df(spark, [0, 1, 10_000, 234_567], "n long")

    repeated_df = repeat_rows(counts_df, F.col("n")).withColumn(
        "task", F.spark_partition_id()
    )

    assert rows(repeated_df.groupBy("n").count()) == [
        (n, n) for n in (1, 10_000, 234_567)
    ]
    assert repeated_df.filter("n > 10000").select("task").distinct().count() > 1
