"""Tests for appending queued rows with schema drift. The malformed rows are synthetic."""

import json

from pyspark.sql.types import StructType

from marketledger.operators.admission import enforce_schema, validate_queue
from marketledger.plans.queued_rows import append_strict, append_permissive
from marketledger.sources.schemas import INPUT_SCHEMAS
from marketledger.sources.versioned_tables import BatchLog
from tests.builders import asin_row, at, country_row, stopped_at
from tests.results import rows

LINEAGE = {
    "run_id": "new",
    "scope": "EU",
    "snapshot_date": "2026-03-10",
    "ingested_at": "2026-03-10T05:00:00Z",
}


def add_queued_rows(inputs, *payloads):
    queued_rows = [
        {
            "row_id": index,
            "row_index": index,
            "seller_id": 7,
            "run_id": "new",
            "target_table": "target",
            "row_json": (
                payload if isinstance(payload, str) else json.dumps(LINEAGE | payload)
            ),
        }
        for index, payload in enumerate(payloads)
    ]
    return inputs.add("insert_queue", *queued_rows, queued_rows[0])


def test_validate_queue_rejects_values_that_do_not_match_schema(inputs):
    valid_payloads = [
        {"units_sold": value} for value in (3, "3", "-3", 2**63 - 1, None)
    ]
    invalid_payloads = [
        *[
            {"units_sold": value}
            for value in (3.0, "3.0", " 3", "", 2**63, str(2**63), True, [3])
        ],
        *[{"asin": value} for value in (7, {"a": 1}, False)],
        *[
            {"snapshot_date": text}
            for text in ("2026-02-30", "2026-3-1", "2026-03-10T00", None)
        ],
        *[
            {"ingested_at": f"2026-03-10{time}"}
            for time in ("", "T24:00:00Z", " 05:00:00Z")
        ],
        *['{"run_id": "new"', "[]", "{}"],
    ]
    schema = StructType.fromDDL(INPUT_SCHEMAS["asin_daily_history"])

    validated_df = validate_queue(
        add_queued_rows(inputs, *valid_payloads, *invalid_payloads),
        schema,
        strict=False,
    )

    accepted = [
        reason is None for _, reason in rows(validated_df, "row_index", "reject_reason")
    ]
    assert accepted == [True] * len(valid_payloads) + [False] * len(invalid_payloads)


def test_permissive_append_drops_unknown_fields_and_is_idempotent(inputs, warehouse):
    table = warehouse.copy_in(
        "target", inputs.add("asin_daily_history", asin_row("old", 1))
    )
    schema = table.schema()
    queue_df = add_queued_rows(
        inputs, {"units_sold": "4", "Units_Sold": 9}, {"units_sold": "x", "b": None}
    )

    append_permissive(queue_df, warehouse, "target")
    report_df = append_permissive(queue_df, warehouse, "target")

    assert rows(report_df) == [("new", 1, 1, [1], ["Units_Sold", "b"])]
    stored_rows = rows(
        table.read(), "run_id", "seller_id", "ingested_at", "asin", "units_sold"
    )
    assert stored_rows == [("new", 7, at(5), None, 4), ("old", 1, at(1), "P1", 1)]
    assert table.schema() == schema
    rejected_rows = rows(
        warehouse.table("target_rejects").read(), "row_index", "reject_reason"
    )
    assert rejected_rows == [(1, "units_sold is not a valid bigint")]


def test_rows_with_identical_payloads_are_each_appended_once_after_crash(
    inputs, warehouse
):
    table = warehouse.copy_in("target", inputs.add("asin_daily_history"))
    queue_df = add_queued_rows(inputs, {}, {}, {})
    append_permissive(queue_df.filter("row_id < 1"), warehouse, "target")
    with stopped_at(BatchLog, "written", lambda _, version: version == 1):
        append_permissive(queue_df.filter("row_id = 1"), warehouse, "target")

    report_df = append_permissive(queue_df.filter("row_id > 0"), warehouse, "target")

    assert rows(report_df, "inserted") == [(2,)]
    assert table.read().count() == 3


def test_strict_append_rejects_unknown_fields_and_flags_rejected_total_row(
    inputs, warehouse
):
    table = warehouse.copy_in(
        "target", inputs.add("daily_agg_history", country_row("old", 1))
    )
    total_row = {"country_code": "EU", "marketplace_id": "__ALL__", "note": None}
    queue_df = add_queued_rows(
        inputs, {"country_code": "DE"}, "[]", {"scope": None}, total_row, "{"
    )

    report = append_strict(queue_df, warehouse, "target").first()

    assert report[:6] == ("new", 1, 4, [1, 2, 3, 4], True, "BQ_INSERT_FAILED")
    assert [error.reject_reason for error in report.first_errors] == [
        "the row is not a JSON object",
        "scope is required",
        "no such field: note",
    ]
    assert table.read().count() == 2


def test_enforce_schema_drops_unknown_columns_or_rejects_rows_when_strict(spark):
    df = spark.sql("SELECT 1L AS known, 2 AS extra")
    schema = StructType.fromDDL("known bigint")

    permissive_result, strict_result = (
        enforce_schema(df, schema, strict) for strict in (False, True)
    )

    assert (rows(permissive_result.accepted), permissive_result.dropped_columns) == (
        [(1,)],
        ["extra"],
    )
    assert permissive_result.rejected is None
    assert rows(strict_result.accepted) == []
    assert rows(strict_result.rejected) == [(1, 2, "no such field: extra")]
