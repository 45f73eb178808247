"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketledger.operators import calls, sales_tables
from marketledger.operators.order_feed import (
    current_orders,
    join_order_lines,
    orders_near,
    build_status_periods,
)
from marketledger.operators.sales_runs import SalesRuns
from marketledger.operators.skew import lookup
from marketledger.operators.versions import newest_batch
from marketledger.plans.validation import SalesHistory, validate_history
from marketledger.queries.stock import days_of_cover
from marketledger.session import apply_defaults
from marketledger.sources.inputs import Inputs, Selection, collect_snapshot_dates
from marketledger.sources.responses import item_pages
from marketledger.sources.schemas import DAY_KEY
from tests.builders import (
    DAY,
    MARKETPLACES,
    asin_row,
    at,
    day,
    single_order_page,
    sighting,
)


@pytest.fixture
def cluster_like(spark):
    """Return a session with auto-broadcast disabled and a 10 KB skewed partition threshold."""
    session = spark.newSession()
    for key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.maxMetadataStringLength": "1000",
    }.items():
        session.conf.set(key, value)
    apply_defaults(session)
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def test_skew_join_splits_hot_key_against_aggregated_table(cluster_like, plan_of):
    facts_df = cluster_like.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 10 = 0, id, -1) AS key", "1 AS version", "xxhash64(id) AS filler"
    )
    counts_df = facts_df.groupBy("key").agg(F.count("*").alias("size"))

    joined_dfs = lookup(facts_df, counts_df, ["key"], "left"), newest_batch(
        facts_df, ["key"], ["version"]
    )

    for joined_df in joined_dfs:
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in plan_of(joined_df)


def test_current_orders_applies_window_group_limit_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(current_orders(Inputs(spark, data_dir).read("order_feed")))

    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_per_order_aggregation_reuses_join_partitioning(
    cluster_like, data_dir, plan_of
):
    inputs = Inputs(cluster_like, data_dir)
    orders_df = current_orders(inputs.read("order_feed"))
    joined_df = join_order_lines(orders_df, inputs.read("order_lines"), "asin", "units")

    plan = plan_of(joined_df.groupBy("amazon_order_id", "asin").agg(F.sum("units")))

    assert "Exchange" not in plan.split("SortMergeJoin")[0]
    assert "title" not in plan


def test_responses_are_parsed_once_and_only_raw_tables_extract_raw_json(
    spark, data_dir, plan_of
):
    inputs = Inputs(spark, data_dir)
    tables = sales_tables.build_tables(SalesRuns.read(inputs), inputs.marketplaces)

    for name, df in tables.items():
        plan = plan_of(df)
        assert plan.count("parseJson") == 2 and "from_json" not in plan
        assert (
            "EqualTo(endpoint,orders)" in plan
            and "EqualTo(endpoint,order_items)" in plan
        )
        assert ("raw_records" in plan) == name.endswith("_raw")


def test_raw_lines_join_orders_without_broadcast(spark, data_dir, plan_of):
    inputs = Inputs(spark, data_dir)

    plan = plan_of(
        sales_tables.order_items_raw(SalesRuns.read(inputs), inputs.marketplaces)
    )

    assert re.findall(r"(\w+Join) \[[^\]]*amazon_order_id", plan) == ["SortMergeJoin"]


def test_parsed_response_size_estimate_stays_above_broadcast_threshold(
    cluster_like, inputs, plan_of
):
    inputs.add("api_responses", *single_order_page("r"))
    input_bytes = sum(
        file.stat().st_size for file in Path(inputs.path("api_responses")).iterdir()
    )
    cluster_like.conf.set("spark.sql.autoBroadcastJoinThreshold", input_bytes // 4)
    pages_df = item_pages(Inputs(cluster_like, inputs.folder).responses_to_parse())
    runs_df = cluster_like.range(10**6).selectExpr("string(id) AS run_id")

    assert "Broadcast" not in plan_of(runs_df.join(pages_df, "run_id", "left"))


def test_repartitions_before_parsing_only_for_single_small_file(
    spark, data_dir, inputs, plan_of
):
    inputs.add("api_responses", *single_order_page("r"))

    def get_plan_steps(source):
        return re.findall(
            "Exchange|parseJson", plan_of(item_pages(source.responses_to_parse()))
        )

    assert get_plan_steps(Inputs(spark, data_dir)) == ["parseJson", "Exchange"]
    assert get_plan_steps(inputs) == ["Exchange", "parseJson"]


def test_aggregates_over_checkpointed_pages_do_not_read_raw_json(
    cluster_like, data_dir, plan_of
):
    inputs = Inputs(cluster_like, data_dir)
    tables = sales_tables.build_tables(
        SalesRuns.read(inputs).checkpointed(), inputs.marketplaces
    )

    for name, df in tables.items():
        assert ("raw_records" in plan_of(df)) == name.endswith("_raw")


def test_partition_filter_is_pushed_down_to_candidate_order_scan(
    cluster_like, data_dir, plan_of
):
    inputs = Inputs(cluster_like, data_dir)
    partition_filter = Selection(scopes=["EU"], days=[DAY])

    for df in orders_near(
        inputs.read("order_feed"), inputs.read("order_lines"), partition_filter
    ):
        for predicate in (
            "GreaterThanOrEqual(created_at",
            "LessThan(created_at",
            "EqualTo(scope,EU)",
        ):
            assert predicate in plan_of(df)


def test_planning_date_filter_is_pushed_down_to_sales_scan(
    cluster_like, data_dir, plan_of
):
    plan = plan_of(days_of_cover(cluster_like, data_dir))

    scans = [line for line in plan.splitlines() if "asin_daily_history" in line]
    assert scans and all("In(snapshot_date" in scan for scan in scans)


def test_marketplace_lookups_do_not_prevent_exchange_reuse(
    cluster_like, data_dir, plan_of
):
    inputs = Inputs(cluster_like, data_dir)
    known_scope_df = inputs.read("order_feed").filter(inputs.marketplaces.knows_scope())
    counts_df = known_scope_df.groupBy(inputs.marketplaces.country()).count()

    union_df = counts_df.union(counts_df)

    assert union_df.toArrow().num_rows > 0
    assert "ReusedExchange" in plan_of(union_df)


def test_status_periods_scan_feed_once(spark, data_dir, plan_of):
    periods_df = build_status_periods(Inputs(spark, data_dir).read("order_feed"))

    assert periods_df.toArrow().num_rows > 0
    assert plan_of(periods_df).count("FileScan") == 1


def test_partition_filter_prunes_partitions(inputs, warehouse, plan_of):
    table = warehouse.table("sales_asin_daily")
    table.append(
        inputs.add("asin_daily_history", asin_row("r", 1, snapshot_date=day(1)))
    )

    plan = plan_of(Selection(scopes=["EU"], days=[DAY]).apply(table.read()))

    assert re.search(r"PartitionFilters: \[[^\]]*snapshot_date", plan)
    assert "DataFilters: []" in plan


def test_validating_partitioned_tables_scans_once_per_check(
    spark, data_dir, warehouse, plan_of
):
    inputs = Inputs(spark, data_dir)
    partition_filter = Selection(
        days=collect_snapshot_dates(inputs.read("order_items_history"))[:2]
    )
    for target, source in {
        "order_items_raw": "order_items_history",
        "orders_daily_agg": "daily_agg_history",
        "sales_asin_daily": "asin_daily_history",
    }.items():
        warehouse.copy_in(target, partition_filter.apply(inputs.read(source)))
    days_df = inputs.read("daily_agg_history").select(*DAY_KEY).distinct()

    report_df = validate_history(
        SalesHistory.of_warehouse(warehouse), partition_filter, days_df
    )

    assert (
        len(re.findall(r"PartitionFilters: \[[^\]]*snapshot_date", plan_of(report_df)))
        == 4
    )


def test_time_window_filter_is_pushed_down_to_parquet_scan(
    cluster_like, inputs, plan_of
):
    inputs.add("order_feed", sighting("A"))
    feed_df = Inputs(cluster_like, inputs.folder).read("order_feed")

    plan = plan_of(
        calls.filter_orders_by_window(
            feed_df, MARKETPLACES, "EU", at(0), at(24), "last"
        )
    )

    assert "GreaterThanOrEqual(updated_at" in plan and "In(marketplace_id" in plan
