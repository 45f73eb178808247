"""Tests that compare each query with its reference SQL on the shared tables and check its plan."""

import pytest

from marketledger.queries import daily_sales, streams
from marketledger.queries.catalog import discover_queries, get_reference_sql
from tests.results import assert_results_equal, rows, run_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture
def explained_steps(spark, monkeypatch):
    """Print the plan on every write and checkpoint, since that is where jobs do their work."""
    df_class = type(spark.range(0))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "write", property(lambda df: df.explain() or original_write(df))
    )
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )


@pytest.mark.usefixtures("explained_steps")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_without_python_udfs_or_cross_joins(
    spark, data_dir, name, capsys
):
    result_df = QUERIES_WITH_SQL[name](spark, data_dir)
    expected = run_sql(get_reference_sql(QUERIES_WITH_SQL[name]), data_dir)

    assert expected.num_rows > 0
    assert_results_equal(result_df, expected)
    result_df.explain()
    plan = capsys.readouterr().out
    for operator in (
        "EvalPython",
        "InPandas",
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
    ):
        assert operator not in plan


def test_daily_sales_job_reports_each_stage_and_sets_error_only_on_failure(
    spark, data_dir
):
    report_df = daily_sales.daily_sales_job(spark, data_dir)

    assert_results_equal(
        report_df.drop("error"), run_sql(daily_sales.DAILY_SALES_STATUS_SQL, data_dir)
    )
    assert report_df.where("ok != (error IS NULL)").isEmpty()


def test_new_order_stream_emits_one_event_per_new_order(spark, data_dir):
    emitted = rows(streams.stream_new_orders(spark, data_dir))
    order_events = rows(run_sql(streams.NEW_ORDER_SIGHTINGS_SQL, data_dir))

    assert set(emitted) <= set(order_events)
    assert [row[:4] for row in emitted] == sorted({row[:4] for row in order_events})


def test_ingestion_verifies_complete_runs_and_validates_their_days(spark, data_dir):
    report = daily_sales.ingest_and_validate_job(spark, data_dir).toArrow()
    expected_statuses = run_sql(daily_sales.DAILY_SALES_STATUS_SQL, data_dir)

    assert_results_equal(
        report.select(expected_statuses.column_names), expected_statuses
    )
    for run in report.to_pylist():
        assert run["verdict"] == ("OK" if run["ok"] else "RESPONSE_NOT_OK")
        assert run["ok"] or not run["accepted"]
        if run["ok"] and not run["dry"]:
            assert run["total_view_result"] == (
                "PASS" if run["scope"] == "EU" else "FAIL"
            )
            assert run["units_sold"] == run["stored_units_sold"]
            # In this warehouse, a day can only be invalid if two runs occur in the same second.
            assert run["accepted"] == (run["duplicates_result"] == "PASS")
            has_items = run["items_rows_count"] > 0
            assert ("order_items_raw.item_pos" in run["dropped_columns"]) == has_items
    assert any(
        run["accepted"] and run["relisted_item_keys"] for run in report.to_pylist()
    )
