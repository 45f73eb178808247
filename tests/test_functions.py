"""Tests for column expressions. The malformed and error response bodies are synthetic."""

import json
import sys
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketledger.functions import dates, json_values
from marketledger.functions.http import error_message
from marketledger.functions.numbers import floor_div
from marketledger.functions.orders import (
    is_canceled,
    is_non_amazon,
    net_units,
    status_label,
)
from marketledger.functions.scopes import api_region, fba_pools
from marketledger.functions.text import WHITE_SPACE
from marketledger.sources.inputs import Inputs
from marketledger.sources.marketplaces import (
    MAX_MARKETPLACES,
    Marketplace,
    Marketplaces,
)
from marketledger.sources.responses import raw_records
from tests.builders import MARKETPLACES
from tests.results import evaluate, make_df


def assert_expression_results(spark, expression, cases, schema="x string"):
    assert (
        dict(zip(cases, evaluate(make_df(spark, cases, schema), expression))) == cases
    )


def test_white_space_matches_python_isspace():
    assert set(WHITE_SPACE) == {
        c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()
    }


def test_is_canceled_ignores_case_but_not_padding(spark):
    cases = {
        "Canceled": True,
        "CANCELLED": True,
        " Canceled": False,
        "canceled\n": False,
    }
    assert_expression_results(
        spark, is_canceled("x"), cases | {"Pending": False, "": False, None: False}
    )


def test_blank_and_padded_channels_count_as_amazon(spark):
    amazon_cases = dict.fromkeys(
        [None, "", WHITE_SPACE, "\xa0AMAZON.de", " amazon store "], False
    )
    assert_expression_results(
        spark,
        is_non_amazon("x"),
        amazon_cases | {"Non-Amazon": True, "Webshop": True, "x": True},
    )


def test_status_label_trims_and_maps_blanks_to_unknown(spark):
    cases = {
        "\tShipped\xa0": "Shipped",
        "shipped": "shipped",
        " \n": "UNKNOWN",
        None: "UNKNOWN",
    }
    assert_expression_results(spark, status_label("x"), cases)


def test_net_units_are_never_negative(spark):
    cases = {(3, 1): 2, (1, 3): 0, (None, 1): 0, (2, None): 2, (None, None): 0}
    assert_expression_results(spark, net_units("x", "y"), cases, "x bigint, y bigint")


def test_floor_div_is_exact_and_rounds_down(spark):
    cases = {7: 2, -7: -3, -6: -2, 2**62 + 2: (2**62 + 2) // 3}
    assert_expression_results(spark, floor_div(F.col("x"), 3), cases, "x bigint")


def test_scope_maps_to_api_region_and_fba_pools(spark):
    region_cases = {
        "uk": "EU",
        "EU": "EU",
        "mx": "NA",
        "": "NA",
        None: "NA",
        "fe": "FE",
        " eu": " EU",
    }
    assert_expression_results(spark, api_region("x"), region_cases)
    assert_expression_results(
        spark,
        fba_pools(F.col("x")),
        {"EU": ["DE", "UK"], "UK": ["UK"], "NA": ["US"], "FE": []},
    )


def test_marketplace_resolves_to_country_only_within_its_scope(spark):
    unknown_cases = dict.fromkeys([("EU", "M-UK"), ("FE", "M-DE"), ("EU", None)], "UNK")
    cases = {("EU", "M-DE"): "DE"} | unknown_cases
    assert_expression_results(
        spark, MARKETPLACES.country("x", "y"), cases, "x string, y string"
    )
    assert_expression_results(
        spark, MARKETPLACES.time_zone("x"), {"UK": "Europe/London", "FE": "UTC"}
    )


def test_missing_settings_fall_back_to_default_marketplaces(spark, tmp_path):
    defaults = Inputs(spark, tmp_path).marketplaces

    assert [len(defaults.ids(scope)) for scope in ("eu", "UK", "NA")] == [7, 1, 3]


def test_marketplaces_reject_unknown_scope_and_oversized_table(spark):
    with pytest.raises(ValueError, match="unknown scope"):
        MARKETPLACES.ids("FE")
    columns = [f"string(id) AS {name}" for name in Marketplace._fields]
    with pytest.raises(ValueError, match="at most"):
        Marketplaces.from_table(spark.range(MAX_MARKETPLACES + 1).selectExpr(*columns))


def test_day_bounds_handle_dst_transitions(spark):
    zone = F.col("zone")
    bounds = [
        dates.iso_utc(bound("day", zone)) for bound in (dates.day_start, dates.day_end)
    ]
    cases = {
        (
            "America/Los_Angeles",
            date(2026, 1, 15),
        ): "2026-01-15T08:00:00Z 2026-01-16T08:00:00Z",
        (
            "America/Los_Angeles",
            date(2026, 3, 8),
        ): "2026-03-08T08:00:00Z 2026-03-09T07:00:00Z",
        (
            "Europe/Berlin",
            date(2026, 3, 29),
        ): "2026-03-28T23:00:00Z 2026-03-29T22:00:00Z",
        (
            "Europe/Berlin",
            date(2026, 10, 25),
        ): "2026-10-24T22:00:00Z 2026-10-25T23:00:00Z",
        (
            "Europe/London",
            date(2026, 3, 29),
        ): "2026-03-29T00:00:00Z 2026-03-29T23:00:00Z",
    }
    assert_expression_results(
        spark, F.concat_ws(" ", *bounds), cases, "zone string, day date"
    )


def test_local_date_rolls_over_at_local_midnight(spark):
    cases = {
        datetime(2026, 3, 28, 22, 59, 59, 999999, UTC): date(2026, 3, 28),
        datetime(2026, 3, 28, 23, tzinfo=UTC): date(2026, 3, 29),
        datetime(2026, 3, 29, 22, tzinfo=UTC): date(2026, 3, 30),
    }
    assert_expression_results(
        spark, dates.local_date("x", F.lit("Europe/Berlin")), cases, "x timestamp"
    )


def test_dates_are_parsed_by_position(spark):
    valid_dates = ["2026-03-01", "2026/03/01", "2026x03\n01T08:30", "2026103101"]
    invalid_dates = [
        "2026-02-30",
        "0000-01-01",
        "17.03.2026",
        "2026-3-1",
        "２０２６-03-01",
        "",
        None,
    ]
    cases = dict.fromkeys(valid_dates, date(2026, 3, 1)) | dict.fromkeys(invalid_dates)
    assert_expression_results(spark, dates.parse_date_by_position("x"), cases)


def test_quantity_truncates_fractions_and_parses_only_integer_strings(spark):
    numeric_cases = {
        "3": 3,
        "2.9": 2,
        "-2.9": -2,
        "1e2": 100,
        '"3"': 3,
        '"+4"': 4,
        '"-05"': -5,
    }
    empty_cases = dict.fromkeys(["null", '""', None], 0)
    invalid_cases = dict.fromkeys(
        ['"two"', '"2.5"', '" 3"', '"3\\n"', '"1e2"', '"３"', "1e30", "[1]"]
    )
    assert_expression_results(
        spark,
        json_values.quantity(F.parse_json("x")),
        numeric_cases | empty_cases | invalid_cases,
    )


def test_parsing_accepts_only_a_single_complete_json_object(spark):
    valid_objects = {" {} \n": "{}", '{"a":1,"a":2}': '{"a":2}'}
    trailing_content = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1},2', '{"a":1}]']
    malformed = ['{"a":', "{'a':1}", '{"a":1,}', '{"a":NaN}']
    cases = valid_objects | dict.fromkeys(
        [*trailing_content, *malformed, "[]", "null", '"{}"', "", None]
    )

    parsed_df = json_values.with_parsed_object(make_df(spark, cases), "parsed", "x")

    assert evaluate(parsed_df, F.to_json("parsed")) == list(cases.values())
    assert_expression_results(
        spark,
        json_values.is_object_text("x"),
        {text: text in valid_objects for text in cases},
    )


SCALARS = (
    st.none() | st.booleans() | st.integers(-(2**63), 2**63 - 1) | st.text(max_size=8)
)
KEYS = st.sampled_from(["payload", "Payload", "Orders", "", "é", "😀"])
VALUES = st.recursive(
    SCALARS, lambda inner: st.lists(inner) | st.dictionaries(KEYS, inner), max_leaves=8
)
NESTED_PAYLOADS = st.tuples(st.dictionaries(KEYS, VALUES), st.integers(0, 40))


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(NESTED_PAYLOADS, min_size=10, max_size=20))
def test_with_payload_unwraps_to_innermost_object(spark, cases):
    bodies, expected = [], []
    for value, depth in cases:
        wrapper = '{"payload": ' if depth % 2 else '{"payloa\\u0064": '
        bodies.append(wrapper * depth + json.dumps(value) + "}" * depth)
        while type(value.get("payload")) is dict:
            value, depth = value["payload"], depth + 1
        expected.append({"payload": value, "wrap_depth": depth})

    unwrapped_df = json_values.with_payload(make_df(spark, bodies), "x")

    actual_json = evaluate(unwrapped_df, F.to_json(F.struct("payload", "wrap_depth")))
    assert [json.loads(text) for text in actual_json] == expected


def test_object_keys_include_null_fields_and_sort_by_code_point(spark):
    cases = {
        '{"😀":1,"b":null,"ｚ":{},"B":[]}': ["B", "b", "ｚ", "😀"],
        "[1]": [],
        None: [],
    }
    assert_expression_results(spark, json_values.object_keys(F.parse_json("x")), cases)


def test_json_types(spark):
    cases = {
        '"1"': "string",
        "1": "number",
        "1.5": "number",
        "1e3": "number",
        "true": "boolean",
    }
    other_cases = {"null": "null", "[]": "array", "{}": "object"}
    assert_expression_results(
        spark, json_values.json_type(F.parse_json("x")), cases | other_cases
    )


def test_raw_records_preserve_numeric_precision(spark):
    record = '{"a":null,"n":123456789012345678901234567890,"z":12345678901234567.89}'
    body = f'{{"payload": [], "Orders": [{record}, {{}}]}}'
    bodies = [
        '{"Orders": 1, "payload":' * depth + body + "}" * depth for depth in range(5)
    ]
    unwrapped_df = json_values.with_payload(make_df(spark, bodies), "x")

    assert evaluate(unwrapped_df, raw_records("orders")) == [[record, "{}"]] * len(
        bodies
    )


def test_with_members_overwrites_matching_keys_and_preserves_others(spark):
    unchanged_members = '"deep":{"n":[12345678901234567.89,null]},"gone":null'
    updated_json = json_values.with_members("x", {"n": F.lit(2), "ok": F.lit(True)})
    assert_expression_results(
        spark,
        updated_json,
        {
            f'{{"n":"old",{unchanged_members}}}': f'{{{unchanged_members},"n":2,"ok":true}}'
        },
    )


def test_error_message_extracts_most_specific_detail(spark):
    details = {
        '{"errors":[{"code":"Denied","message":"No role"},{"message":"x"}]}': "Denied - No role",
        '{"errors":[{"code":"","message":"","details":"Why"}]}': "Why",
        '{"errors":[{"z": 1, "code": "Odd"}]}': 'Odd - {"z":1,"code":"Odd"}',
        '{"errors":["Bare"]}': '"Bare"',
        '{"errors":[],"message":"Plain"}': "Plain",
        '{"errors":"text","message":""}': "",
        '{"message":null,"error":{"b": [1, 2], "a": true}}': '{"b":[1,2],"a":true}',
        '{"payload":{"message":"Wrapped"}}': '{"payload":{"message":"Wrapped"}}',
        '{"message":"Cut off", ': '{"message":"Cut off", ',
        " " + "😀" * 600: " " + "😀" * 499,
        "\xa0\n": "(empty response)",
        None: "(empty response)",
    }
    cases = {body: f"HTTP 0: {detail}" for body, detail in details.items()}
    assert_expression_results(spark, error_message(F.lit(None).cast("int"), "x"), cases)
