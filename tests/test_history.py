"""Tests for views, quality checks and maintenance of the append-only sales history."""

from marketledger.operators import history, quality
from marketledger.plans.current_state import current_asin_table, merge_asin_runs
from marketledger.plans.item_maintenance import (
    MigrationResult,
    compact_items,
    migrate,
    repair_items,
)
from marketledger.plans.validation import (
    SalesHistory,
    evaluate_daily_validity,
    validate_history,
)
from marketledger.plans.views import create_country_view, create_total_view
from marketledger.sources.inputs import Selection
from marketledger.sources.tables import Table
from tests.builders import (
    DAY,
    asin_row,
    country_row,
    day,
    item_row,
    on,
    stopped_at,
    corrupt_day_partitions,
)
from tests.results import assert_results_equal, rows


def test_views_reflect_new_runs_and_retain_rows_not_superseded(spark, inputs):
    inputs.add(
        "daily_agg_history",
        *[country_row("a", 1, country) for country in ("DE", "UNK", "EU")],
    )
    create_country_view(spark, inputs.path("daily_agg_history"))
    create_total_view(spark, inputs.path("daily_agg_history"))

    history_df = inputs.add(
        "daily_agg_history", *[country_row(run_id, 2) for run_id in "bcc"]
    )

    countries_df = spark.sql("SELECT country, run_id FROM sales_daily_latest_country")
    assert rows(countries_df) == [("DE", "c"), ("UNK", "a")]
    assert rows(spark.sql("SELECT country, run_id FROM sales_daily_latest_all")) == [
        ("EU", "a")
    ]
    assert rows(history.get_latest_batch(history_df), "run_id") == [
        ("b",),
        ("c",),
        ("c",),
    ]
    assert rows(quality.reconcile_eu_total(history_df)) == [
        (1, DAY, 1, 1, 2, 2, 2, "FAIL")
    ]


def test_validation_covers_tied_runs_missing_totals_and_empty_days(inputs):
    inputs.add(
        "daily_agg_history",
        *[country_row("a", 1, "EU"), country_row("a", 1)],
        *[country_row(run_id, 1, "EU", snapshot_date=day(1)) for run_id in "bc"],
        country_row("d", 1, "EU", snapshot_date=day(2)),
        country_row("e", 2, snapshot_date=day(2)),
        country_row("f", 1, "UK", scope="UK"),
    )
    inputs.add("asin_daily_history", asin_row("a", 1), asin_row("a", 1))
    item_rows = [
        item_row("a", 1),
        item_row("a", 1),
        item_row("a", 1, asin=None),
        item_row("z", 0, "B"),
    ]
    inputs.add("order_items_history", *item_rows)

    partition_filter = Selection(
        scopes=["EU"], days=[day(offset) for offset in range(4)]
    )
    report = validate_history(SalesHistory.of_inputs(inputs), partition_filter)

    count_columns = ["items_row_count", "items_distinct_key_count", "asin_row_count"]
    assert rows(report, "snapshot_date", *count_columns, *report.columns[-3:]) == [
        (day(0), 3, 1, 2, "PASS", "PASS", "PASS"),
        (day(1), None, None, None, "FAIL", "FAIL", "PASS"),
        (day(2), None, None, None, "PASS", "FAIL", "PASS"),
        (day(3), None, None, None, "PASS", "FAIL", "FAIL"),
    ]


def test_restatement_delta_is_relative_to_previous_version(inputs):
    versions = [
        ("a", 1, 5),
        ("b", 1, 7),
        ("c", 1.5, 7),
        ("d", 30, 4),
        ("d", 30, 4),
        ("e", 31, 4),
    ]
    history_df = inputs.add(
        "daily_agg_history",
        *[country_row(run_id, hour, units=units) for run_id, hour, units in versions],
        *[country_row(run_id, hour, "FR") for run_id, hour, _ in versions],
    )

    restatements_df = history.restatements(history_df)

    assert rows(
        restatements_df, "run_id", "previous_run_id", "units_delta", "seconds_later"
    ) == [
        ("b", "a", 2, 0),
        ("d", "c", -3, 28.5 * 3600),
    ]


def test_duplicate_write_fails_reproducibility_check(inputs):
    history_df = inputs.add(
        "asin_daily_history",
        *[asin_row("a", 1, units=9), asin_row("b", 2), asin_row("c", 2)],
        *[asin_row(run_id, 1, seller_id=2) for run_id in "dee"],
        asin_row("only", 1, seller_id=3),
    )

    assert [
        row[3:] for row in rows(quality.check_rerun_reproducibility(history_df))
    ] == [
        ("c", "b", 0, 0, True),
        ("e", "d", 1, 0, False),
    ]


def test_rows_are_compared_only_for_days_with_digest_mismatch(inputs, monkeypatch):
    rows_by_seller = {
        1: [
            item_row("a", 1, "A"),
            item_row("a", 1, "B"),
            item_row("b", 2, "B"),
            item_row("b", 2),
        ],
        2: [item_row("a", 1), item_row("b", 2, seller_sku="DE", country=None)],
        3: [*[item_row("a", 1, "A")] * 2, *[item_row("b", 2, "B")] * 2],
    }
    item_rows = [
        row | {"seller_id": seller_id}
        for seller_id, seller_rows in rows_by_seller.items()
        for row in seller_rows
    ]
    materialized_dfs = []
    materialize = quality.materialize
    monkeypatch.setattr(
        quality,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )

    report = quality.check_rerun_reproducibility(
        inputs.add("order_items_history", *item_rows)
    )

    assert [row[5:] for row in rows(report)] == [
        (0, 0, True),
        (1, 1, False),
        (2, 2, False),
    ]
    assert set(rows(materialized_dfs[-1], "seller_id")) == {(2,), (3,)}


def test_migration_is_idempotent(inputs, warehouse):
    items_df = inputs.add("order_items_history", item_row("a", 1))
    items_table = warehouse.copy_in(
        "order_items_raw", items_df.drop("seller_sku", "marketplace_id")
    )

    assert migrate(warehouse) == MigrationResult(["seller_sku", "marketplace_id"], True)
    assert warehouse.table("sales_asin_daily").read().isEmpty()
    warehouse.table("sales_asin_daily").append(
        inputs.add("asin_daily_history", asin_row("a", 1))
    )
    assert migrate(warehouse) == MigrationResult([], False)

    assert rows(items_table.read(), "country", "marketplace_id") == [("DE", None)]
    assert warehouse.table("sales_asin_daily").read().count() == 1


def test_daily_validity_rejects_duplicate_item_writes_but_allows_distinct_lines(inputs):
    agg_rows = [
        country_row("a", 1, country, **on(n))
        for country in ("DE", "EU")
        for n in range(3)
    ]
    inputs.add("daily_agg_history", *agg_rows)
    inputs.add("asin_daily_history")
    inputs.add(
        "order_items_history",
        *[item_row("a", 1, **on(n)) for n in (0, 1, 1, 2)],
        item_row("a", 1, raw_json_str="{}"),
        item_row("tied", 1, raw_json_str="{}", **on(2)),
    )

    validity_df = evaluate_daily_validity(SalesHistory.of_inputs(inputs))

    assert rows(validity_df, "snapshot_date", "sound") == [
        (DAY, True),
        (day(1), False),
        (day(2), False),
    ]


def test_repair_backfills_legacy_rows_and_preserves_others(inputs, warehouse):
    legacy_fields = {"marketplace_id": None, "country": "stale", "seller_sku": "stale"}
    items_df = inputs.add(
        "order_items_history",
        *[item_row("a", 1, **legacy_fields)] * 2,
        item_row("a", 1, "B", raw_json_str="[]", **legacy_fields),
        item_row("b", 2),
        item_row("c", 3, marketplace_id="M-FR", country="FR"),
        item_row("d", 4, country=None),
    )
    repair_items(items_df.filter("run_id = 'a'"), warehouse)

    backfilled_df = repair_items(items_df, warehouse)

    assert rows(backfilled_df, "amazon_order_id", *items_df.columns[-4:]) == [
        *[("A", "SKU", 1, "FR", "M-FR")] * 2,
        ("B", None, None, None, None),
    ]
    expected_df = backfilled_df.union(items_df.filter("marketplace_id IS NOT NULL"))
    assert_results_equal(
        warehouse.published("order_items_repaired", "items").read(), expected_df
    )


def test_restarted_compaction_does_not_lose_or_duplicate_rows(inputs, warehouse):
    items_df = inputs.add(
        "order_items_history",
        *[item_row("a", 1), item_row("b", 2), item_row("c", 2), item_row("c", 2)],
        item_row("d", 1, snapshot_date=day(1)),
    )
    compact_items(items_df.filter("run_id = 'a'"), warehouse)
    with stopped_at(Table, "_write", lambda table, _: table.path.endswith("archive")):
        compact_items(items_df, warehouse)
    assert warehouse.published("order_items_compacted", "current").read().count() == 1

    report = compact_items(items_df, warehouse)

    assert [row[2:] for row in rows(report)] == [
        (DAY, "c", 2, 2, 2),
        (day(1), "d", 1, 0, 0),
    ]
    table_names = ("current", "archive")
    current, archive = (
        warehouse.published("order_items_compacted", name) for name in table_names
    )
    assert_results_equal(current.read().union(archive.read()), items_df)


def test_merging_newer_run_replaces_only_its_day_partition(inputs, warehouse):
    history_df = inputs.add(
        "asin_daily_history",
        *[asin_row("a", 1, asin) for asin in ("same", "changed", "gone")],
        asin_row("other day", 1, snapshot_date=day(1)),
        *[
            asin_row("b", 2, "same"),
            asin_row("b", 2, "changed", 5),
            asin_row("b", 2, "new"),
        ]
        * 2,
    )
    merge_asin_runs(history_df.filter("run_id != 'b'"), warehouse)

    with corrupt_day_partitions(warehouse, 1):
        changes = merge_asin_runs(
            history_df.filter("run_id = 'b'"), warehouse
        ).toArrow()

    assert rows(changes, "asin", "action", "units_sold", "old_units_sold") == [
        ("changed", "update", 5, 1),
        ("gone", "delete", None, 1),
        ("new", "insert", 1, None),
    ]
    assert rows(merge_asin_runs(history_df.filter("run_id != 'b'"), warehouse)) == []
    assert_results_equal(
        current_asin_table(warehouse).read(),
        history_df.filter("run_id != 'a'").distinct(),
    )
