"""Tests for the command-line interface."""

import pytest

from marketledger.cli import main
from tests.builders import (
    DAY,
    item,
    items,
    orders_response,
    mark,
    order,
    single_order_page,
    run,
)
from tests.results import rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("marketledger.cli.build_session", lambda master: spark)


def test_exit_code_is_zero_only_if_all_selected_runs_succeed(inputs, warehouse, capsys):
    inputs.add("sync_runs", run("sound"), run("broken", scope="UK"))
    inputs.add(
        "api_responses",
        orders_response("sound", order("A")),
        items("sound", "A", item("P1")),
    )
    job_args = [
        "daily-sales",
        "--input",
        inputs.folder,
        "--warehouse",
        warehouse.folder,
    ]

    assert main([*job_args, "--dry"]) == 1
    assert "no orders page was landed" in capsys.readouterr().out
    assert main([*job_args, "--scope", "eu", "--day", str(DAY)]) == 0
    assert main(["validate", "--warehouse", warehouse.folder]) == 0


def test_query_writes_result_to_report_path(spark, inputs, tmp_path):
    inputs.add("orders_checkpoint", mark("A"), mark("A"))
    path = str(tmp_path / "report")

    assert (
        main(
            ["query", "processed_order_ids", "--input", inputs.folder, "--report", path]
        )
        == 0
    )

    assert rows(spark.read.parquet(path)) == [(1, "EU", DAY, "A")]


def test_unknown_scope_or_missing_table_is_usage_error(inputs, warehouse, capsys):
    path_args = ["--input", inputs.folder, "--warehouse", warehouse.folder]

    assert main(["inventory", *path_args, "--scope", "EX"]) == 2
    assert "unknown scope 'EX'" in capsys.readouterr().err
    assert main(["validate", "--warehouse", warehouse.folder]) == 2
    assert "there is no table" in capsys.readouterr().err


def test_complete_publish_repair_and_superseded_commands(inputs, warehouse, capsys):
    path_args = ["--input", inputs.folder, "--warehouse", warehouse.folder]
    inputs.add("sync_runs", run("grows"))
    for page_no, action in enumerate(["added", "replaced"], start=1):
        inputs.add("api_responses", *single_order_page("grows", page_no, units=20))
        assert main(["complete-runs", *path_args]) == 0
        assert action in capsys.readouterr().out

    dataset = warehouse.dataset_name
    query = f"SELECT units_sold FROM {dataset}.sales_daily_latest_all"
    assert main(["publish", *path_args[2:], "--dataset", dataset, "--sql", query]) == 0
    assert " 40|" in capsys.readouterr().out
    assert main(["repair-history", *path_args, "--history", warehouse.folder]) == 0
    assert "grows" in capsys.readouterr().out
    assert main(["superseded", *path_args[2:], "--keep-commits", "0"]) == 0
    assert "orders_raw/revision=00000001" in capsys.readouterr().out
