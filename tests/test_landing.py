"""Tests for loading files from the landing area. The malformed lines are synthetic."""

from pathlib import Path

from marketledger.plans.landed_files import load_landing_area
from marketledger.sources.landing import to_json_lines, write_json_lines
from tests.builders import DAY, at, day, response
from tests.results import assert_results_equal, rows


def test_responses_round_trip_and_malformed_lines_are_quarantined_once(
    inputs, warehouse, tmp_path
):
    bodies = [None, "", 'line\r\nbreak\x85 "quoted" \\ 😀', '{"cut": ']
    responses = [
        response(
            "r", "orders", "EU", body, page_no=page, landed_at=at(microseconds=page)
        )
        for page, body in enumerate(bodies, start=1)
    ]
    responses.append(
        response("r", "fba", "DE", "x", http_status=None, snapshot_date=day(1))
    )
    source_df = inputs.add("api_responses", *responses, responses[2])
    landing_dir = str(tmp_path / "landing")
    write_json_lines(to_json_lines(source_df), landing_dir)
    malformed_lines = [
        '{"run_id":"r"',
        '{"run_id":"r"',
        "",
        '{"run_id":"r"}{"run_id":"s"}',
        '{"run_id":"r"}',
    ]
    Path(landing_dir, f"snapshot_date={DAY}/scope=EU/torn.jsonl").write_text(
        "\n".join(malformed_lines)
    )

    load_landing_area(landing_dir, warehouse)
    report = load_landing_area(landing_dir, warehouse)

    char_count = sum(len(body or "") for body in bodies)
    assert rows(report) == [
        (DAY, "EU", 10, 5, 4, char_count),
        (day(1), "EU", 1, 0, 1, 1),
    ]
    assert_results_equal(warehouse.table("api_responses").read(), source_df.distinct())
    quarantined = rows(warehouse.table("quarantined_lines").read(), "line", "file_name")
    assert [text for text, _ in quarantined] == sorted(malformed_lines)
    assert all(file.endswith("torn.jsonl") for _, file in quarantined)


def test_empty_landing_area_loads_no_rows(warehouse, tmp_path):
    assert rows(load_landing_area(str(tmp_path / "landing"), warehouse)) == []
    assert warehouse.table("api_responses").read().isEmpty()
