"""Tests for entry point calls and reply verification, using synthetic calls and replies."""

import json

from marketledger.operators import calls
from marketledger.operators.order_feed import current_orders
from marketledger.operators.replies import COUNTRY_STATISTICS, verify_replies
from tests.builders import MARKETPLACES, at, api_call_row, sighting
from tests.results import rows


def test_window_is_start_inclusive_and_end_exclusive(inputs):
    feed = inputs.add(
        "order_feed",
        sighting("first", created_at=at(-1), updated_at=at(23)),
        sighting("before", created_at=at(-1, seconds=-1)),
        sighting("after", created_at=at(23), updated_at=at(23)),
        sighting("abroad", marketplace_id="M-UK"),
    )
    log = inputs.add(
        "trigger_log",
        api_call_row(1, scope="eu", called_at=at(23)),
        api_call_row(2, date_param="2026/03/10", filter_mode="LASTUPDATED"),
        api_call_row(3, date_param="10.03.2026"),
    )

    matched_df = calls.match_orders_to_calls(log, current_orders(feed), MARKETPLACES)

    assert rows(matched_df, "call_id", "amazon_order_id") == [
        (1, "first"),
        (2, "before"),
    ]
    for mode, order_id in (("Created", "first"), ("LastUpdated", "before")):
        filtered_df = calls.filter_orders_by_window(
            feed, MARKETPLACES, "eu", at(-1), at(23), mode
        )
        assert rows(filtered_df, "amazon_order_id") == [(order_id,)]


def test_assertions_apply_only_to_successful_replies(inputs):
    def make_reply(countries=None, **fields):
        return json.dumps(
            {"ok": True, "debug": {"order_items_by_country": countries}} | fields
        )

    full_stats = dict.fromkeys(COUNTRY_STATISTICS) | {"items_after_filter": 2}
    detailed = {"compact_reply": False}
    failed = "ASSERTION_FAILED"
    cases = [
        ("", {}, "EMPTY_BODY", []),
        ("[]", {}, "JSON_DECODE_FAILED", []),
        (make_reply(ok="true"), detailed, "RESPONSE_NOT_OK", []),
        (make_reply(status="503"), {}, "RESPONSE_NOT_OK", []),
        (make_reply(status="DRY_RUN", orders_count=1), {"dry": True}, "OK", []),
        (make_reply({"DE": full_stats}, status=200, units_sold=2), detailed, "OK", []),
        (make_reply({"DE": {}}), {}, "OK", []),
        (make_reply(orders_count=1), {}, failed, ["items_rows_count_non_zero"]),
        (
            make_reply([]),
            {"debug_items": True},
            failed,
            ["debug_order_items_by_country_present"],
        ),
        (
            make_reply({"FR": None, "DE": full_stats}, units_sold=3),
            detailed,
            failed,
            ["debug_fields_FR", "units_sold_matches_items_after_filter"],
        ),
    ]
    log = [
        api_call_row(n, reply=text, **flags)
        for n, (text, flags, _, _) in enumerate(cases)
    ]

    verified_df = verify_replies(inputs.add("trigger_log", *log))

    outcomes = rows(verified_df, "call_id", "verdict", "failed_assertions")
    assert [outcome[1:] for outcome in outcomes] == [case[2:] for case in cases]
