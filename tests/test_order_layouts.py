"""Tests for file skipping with the order index and shuffle-free joins of bucketed orders."""

import re
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow.parquet as pq
import pytest

from marketledger.plans import backfill
from marketledger.plans.order_facts import load_order_facts
from marketledger.plans.restatement import restate_changed_days
from marketledger.plans.warehouse import Warehouse
from marketledger.sources import bucketed_orders, order_index
from marketledger.sources.bucketed_orders import BucketedOrders
from marketledger.sources.filesystem import Folder
from marketledger.sources.inputs import Inputs, Selection
from marketledger.sources.order_index import OrderIndex
from marketledger.sources.tables import Table
from tests.builders import (
    DAY,
    InputFolder,
    at,
    day,
    line,
    sighting,
    stopped_at,
    unreadable,
    corrupt_day_partitions,
)
from tests.results import assert_results_equal, make_df, rows

RUN_METADATA_COLUMNS = ["run_id", "ingested_at"]
BACKFILLS = [backfill.backfill_asin_sales, backfill.backfill_country_sales]


@pytest.fixture
def inputs(spark, tmp_path):
    return InputFolder(spark, tmp_path / "inputs, 100% made üp")


def write_order_files(inputs, order_ids, hour):
    """Write orders with one line each and return the paths of the two new files."""
    existing_files = set(Path(inputs.folder).glob("order_*/*.parquet"))
    timestamps = dict.fromkeys(["created_at", "updated_at", "received_at"], at(hour))
    inputs.add(
        "order_feed", *[sighting(order_id, **timestamps) for order_id in order_ids]
    )
    inputs.add(
        "order_lines",
        *[line(order_id, "P1", 2, received_at=at(hour)) for order_id in order_ids],
    )
    return set(Path(inputs.folder).glob("order_*/*.parquet")) - existing_files


@pytest.mark.parametrize("pushed_ids", [0, 1000])
def test_incremental_fact_load_skips_unaffected_files(
    spark, inputs, warehouse, tmp_path, pushed_ids
):
    inputs.add("orders_checkpoint")
    unaffected_files = write_order_files(inputs, ["old"], -200)
    write_order_files(inputs, ["moves", "sent again"], 12)
    inputs.add("order_lines", line("new", "early"))
    load_order_facts(inputs, warehouse)
    write_order_files(inputs, ["new"], 36)
    update_times = {"updated_at": at(40), "received_at": at(-500)}
    inputs.add(
        "order_feed",
        sighting("moves", created_at=at(36), **update_times),
        sighting("sent again"),
    )

    with unreadable(unaffected_files), corrupt_day_partitions(warehouse, -9):
        with mock.patch.object(order_index, "MAX_PUSHED_IDS", pushed_ids):
            incremental_facts = (
                load_order_facts(inputs, warehouse)
                .drop(*RUN_METADATA_COLUMNS)
                .toArrow()
            )

    expected_df = load_order_facts(
        inputs, Warehouse(spark, tmp_path / "fresh"), Selection(days=[day(1)])
    )
    assert_results_equal(incremental_facts, expected_df.drop(*RUN_METADATA_COLUMNS))
    assert incremental_facts.num_rows == 3


def test_orders_excluded_by_partition_filter_are_loaded_later(inputs, warehouse):
    inputs.add("orders_checkpoint")
    write_order_files(inputs, ["first"], 12)
    load_order_facts(inputs, warehouse)
    write_order_files(inputs, ["selected"], 12)
    write_order_files(inputs, ["passed over"], 36)

    filtered_df = load_order_facts(inputs, warehouse, Selection(days=[DAY]))

    assert rows(filtered_df, "order_id") == [("selected",)]
    assert rows(load_order_facts(inputs, warehouse), "order_id") == [("passed over",)]


def test_restatement_skips_files_for_unchanged_days(inputs, warehouse):
    unaffected_files = write_order_files(inputs, ["old"], -200)
    write_order_files(inputs, ["A"], 12)
    write_order_files(inputs, ["same day"], -0.5)
    restate_changed_days(inputs, warehouse)
    inputs.add("order_lines", line("A", "P2", 5, received_at=at(100)))

    with unreadable(unaffected_files):
        changes = rows(restate_changed_days(inputs, warehouse))

    assert changes == [(2, 1, "EU", DAY, 2, 9, 0, 5)]


@pytest.mark.parametrize("fill", BACKFILLS)
def test_partial_backfill_skips_unrelated_order_files(inputs, warehouse, fill):
    unrelated_files = write_order_files(inputs, ["old"], -200)
    partition_filter = Selection(first_day=DAY, last_day=DAY)
    write_order_files(inputs, ["changes later"], -300)
    write_order_files(inputs, ["before midnight in UTC", "moves away"], -0.5)
    inputs.add("order_feed", sighting("changes later", created_at=at(-300)))
    inputs.add(
        "order_feed", sighting("moves away", created_at=at(400), updated_at=at(400))
    )
    inputs.add(
        "order_lines", line("before midnight in UTC", "late", received_at=at(900))
    )
    expected = (
        fill(inputs, warehouse, "all files", partition_filter)
        .drop(*RUN_METADATA_COLUMNS)
        .toArrow()
    )
    OrderIndex(inputs, warehouse.path("order_index")).catch_up()

    with unreadable(unrelated_files):
        assert_results_equal(
            fill(inputs, warehouse, "few files", partition_filter).drop(
                *RUN_METADATA_COLUMNS
            ),
            expected,
        )
    assert sum(expected["units_sold"].to_pylist()) == (
        3 if "asin" in expected.schema.names else 16
    )


def test_sliced_backfill_writes_recent_days_first_and_resumes(inputs, warehouse):
    write_order_files(inputs, ["old"], -200)
    write_order_files(inputs, ["after local midnight"], 23.5)

    def run_backfill():
        return backfill.backfill_in_slices(
            BACKFILLS[0], inputs, warehouse, "run", slice_days=3
        )

    with stopped_at(Table, "append_missing", lambda table, _: table.has_files()):
        run_backfill()
    assert rows(warehouse.table("sales_asin_daily").read(), "snapshot_date") == [
        (day(1),)
    ]
    stored_df = run_backfill()

    assert rows(stored_df, "snapshot_date", "units_sold") == [(day(-9), 2), (day(1), 2)]
    assert len(set(rows(stored_df, *RUN_METADATA_COLUMNS))) == 1


def test_index_is_sorted_and_bloom_filters_exclude_absent_ids(inputs, tmp_path):
    write_order_files(inputs, [f"O{n}" for n in range(0, 1000, 2)], 12)

    OrderIndex(inputs, str(tmp_path / "index")).catch_up()

    (index_file,) = (tmp_path / "index").glob("*/*.parquet")
    order_ids = pq.read_table(index_file)["amazon_order_id"].to_pylist()
    assert order_ids == sorted(order_ids) and len(order_ids) == 1000
    probe_sql = f"SELECT bloom_filter_excludes FROM parquet_bloom_probe('{index_file}', 'amazon_order_id', ?)"
    assert [
        duckdb.execute(probe_sql, [order_id]).fetchone()[0]
        for order_id in ("O50", "O51")
    ] == [False, True]


def test_single_file_input_is_reindexed_when_overwritten(spark, inputs, tmp_path):
    feed_path = tmp_path / "feed.parquet"
    order_ids_df = make_df(spark, ["B"], "amazon_order_id string")
    for order_id in "AB":
        write_order_files(inputs, [order_id], 12)
        pq.write_table(inputs.read("order_feed").toArrow(), feed_path)
        source = Inputs(spark, inputs.folder, {"order_feed": str(feed_path)})
        index = OrderIndex(source, str(tmp_path / "index"))
        index.catch_up()

    assert [rows(df, "amazon_order_id") for df in index.rows_of(order_ids_df)] == [
        [("B",)]
    ] * 2


@pytest.mark.parametrize("fill", BACKFILLS)
def test_bucketed_orders_are_joined_without_a_shuffle(
    spark, data_dir, tmp_path, capsys, fill
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    inputs = Inputs(session, data_dir)
    warehouse = Warehouse(session, tmp_path / "warehouse")
    expected_df = fill(inputs, warehouse, "shuffled")
    backfill.bucket_orders(inputs, warehouse, buckets=5)
    original_append = Table.append_missing

    def explain_and_append(table, df, key):
        return df.explain() or original_append(table, df, key)

    with mock.patch.object(Table, "append_missing", explain_and_append):
        stored_df = fill(inputs, warehouse, "bucketed")

    assert_results_equal(
        stored_df.drop(*RUN_METADATA_COLUMNS), expected_df.drop(*RUN_METADATA_COLUMNS)
    )
    join_subplan = re.split("SortMergeJoin", capsys.readouterr().out)[1]
    assert "Exchange" not in join_subplan and join_subplan.count("Bucketed: true") == 2


def test_bucketed_tables_load_incrementally_and_are_bypassed_on_skew(inputs, warehouse):
    def backfill_units_sold(run_id):
        return rows(
            backfill.backfill_asin_sales(inputs, warehouse, run_id), "units_sold"
        )

    ingested_files = write_order_files(inputs, "AB", 12)
    backfill.bucket_orders(inputs, warehouse, buckets=2)
    inputs.add("order_feed", sighting("A", "Canceled", updated_at=at(20)))
    with stopped_at(Folder, "write_bytes"):
        backfill.bucket_orders(inputs, warehouse)
    with unreadable(ingested_files):
        assert backfill_units_sold("first") == [(2,)]
    bucketed_tables = BucketedOrders(inputs, warehouse.path("bucketed_orders"))
    assert bucketed_tables.read()[0].count() == 3
    with pytest.raises(ValueError, match="2 buckets"):
        backfill.bucket_orders(inputs, warehouse, buckets=3)

    inputs.add("order_lines", *[line("B", "P1") for _ in range(20)])
    with mock.patch.object(bucketed_orders, "MAX_ORDER_LINES", 10):
        assert (
            backfill_units_sold("second") == [(22,)] and not bucketed_tables.is_usable()
        )
