"""Tests for session settings that limit task size and network traffic."""

import pytest

from marketledger import session
from marketledger.operators.order_feed import current_orders, join_order_lines
from marketledger.plans.daily_sales import run_daily_sales
from marketledger.sources.inputs import Inputs
from marketledger.sources.revisions import Revision
from tests.builders import line, single_order_page, run, sighting
from tests.results import rows

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def test_join_parallelism_scales_with_input_despite_few_shuffle_partitions(
    spark, inputs, monkeypatch
):
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 10_000, raising=False)
    test_session = spark.newSession()
    test_session.conf.set("spark.sql.shuffle.partitions", "2")
    test_session.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    test_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    test_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )

    def add_orders_and_get_max_partition_rows(order_numbers):
        inputs.add("order_feed", *[sighting(f"O{n}") for n in order_numbers])
        inputs.add("order_lines", *[line(f"O{n}", "P1") for n in order_numbers])
        tables = Inputs(test_session, inputs.folder)
        joined_df = join_order_lines(
            current_orders(tables.read("order_feed")), tables.read("order_lines")
        )
        partition_ids = joined_df.selectExpr("spark_partition_id()").toArrow()[0]
        assert len(partition_ids) == order_numbers.stop
        return max(partition_ids.value_counts().field("counts").to_pylist())

    baseline_max_rows = add_orders_and_get_max_partition_rows(range(2_000))

    assert (
        add_orders_and_get_max_partition_rows(range(2_000, 20_000))
        < 2 * baseline_max_rows
    )


def test_cluster_defaults_use_small_advisory_partition_size(spark, monkeypatch):
    monkeypatch.setattr(session, "_is_local", lambda _: False)
    cluster_session = spark.newSession()

    session.apply_defaults(cluster_session)

    assert (
        cluster_session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        == "16m"
    )


def test_sales_job_does_not_broadcast_tables_above_threshold(
    inputs, warehouse, monkeypatch, capsys
):
    monkeypatch.setattr(session, "SMALL_BROADCAST_BYTES", 0, raising=False)
    inputs.add("sync_runs", run("r"))
    inputs.add("api_responses", *single_order_page("r"))
    original_write = Revision.write

    def explain_and_write(revision, table, df):
        df.explain()
        return original_write(revision, table, df)

    monkeypatch.setattr(Revision, "write", explain_and_write)
    report = run_daily_sales(inputs, warehouse)

    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
    assert rows(report, "stage", "units_sold") == [("complete", 2)]


@pytest.mark.parametrize(
    "own, within",
    [(None, "262144"), ("64MB", "262144"), ("100k", "100k"), ("-1", "-1")],
)
def test_broadcast_threshold_is_never_increased_and_is_restored_after_error(
    spark, own, within
):
    test_session = spark.newSession()
    if own:
        test_session.conf.set(BROADCAST_THRESHOLD_KEY, own)

    with pytest.raises(RuntimeError), session.small_broadcasts(test_session):
        assert test_session.conf.get(BROADCAST_THRESHOLD_KEY) == within
        raise RuntimeError("stopped by the test")

    assert test_session.conf.get(BROADCAST_THRESHOLD_KEY, None) == own
