"""Queries over the trigger log, which records calls to the entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketledger.operators import calls
from marketledger.operators.order_feed import current_orders
from marketledger.operators.replies import verify_replies
from marketledger.queries.shared_sql import (
    CURRENT_ORDERS,
    SCOPES,
    json_object_sql,
    local_date_sql,
    midnight,
    region,
)
from marketledger.sources.inputs import Inputs

# CTEs that uppercase each call's scope and resolve its time zone and snapshot date.
_RESOLVED_CALLS = f"""
zoned_calls AS (
    SELECT typed.*, scopes.scope IS NOT NULL AS known_scope,
           coalesce(time_zone, 'UTC') AS time_zone,
           date_param[1:4] || date_param[6:7] || date_param[9:10] AS digits
    FROM (SELECT * REPLACE (upper(coalesce(scope, '')) AS scope) FROM trigger_log) AS typed
    LEFT JOIN scopes ON scopes.scope = typed.scope),
resolved_calls AS (
    SELECT *, CASE
        WHEN route <> 'daily' THEN {local_date_sql("called_at", "'UTC'")}
        WHEN coalesce(date_param, '') = '' THEN {local_date_sql("called_at")} - 1
        WHEN regexp_full_match(digits, '[0-9]{{8}}') AND digits >= '0001'
            THEN try_strptime(digits, '%Y%m%d')::DATE END AS snapshot_date
    FROM zoned_calls)"""


def resolve_call_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each call's parameters to a region, time zone, date, UTC window and FBA pools."""
    inputs = Inputs(spark, data_dir)
    return calls.build_call_windows(inputs.read("trigger_log"), inputs.marketplaces)


RESOLVE_CALL_WINDOWS_SQL = f"""
WITH {SCOPES}, {_RESOLVED_CALLS},
bounded AS (
    SELECT *, if(route = 'daily', timezone('UTC', {midnight("snapshot_date")}), NULL) AS starts,
           if(route = 'daily', timezone('UTC', {midnight("snapshot_date + 1")}), NULL) AS ends
    FROM resolved_calls WHERE route IN ('daily', 'inventory'))
SELECT call_id, scope, {region("scope")} AS region, known_scope, time_zone, snapshot_date,
       strftime(starts, '%Y-%m-%dT%H:%M:%SZ') AS start_utc,
       strftime(ends, '%Y-%m-%dT%H:%M:%SZ') AS end_utc,
       date_diff('hour', starts, ends)::INTEGER AS window_hours,
       CASE WHEN route = 'daily' THEN [] WHEN scope = 'EU' THEN ['DE', 'UK']
            WHEN scope = 'UK' THEN ['UK'] WHEN scope = 'NA' THEN ['US'] ELSE [] END AS fba_pools
FROM bounded
"""


def orders_in_call_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orders to each daily call by creation or update time within the call's local day."""
    inputs = Inputs(spark, data_dir)
    orders = current_orders(inputs.read("order_feed"))
    return calls.match_orders_to_calls(
        inputs.read("trigger_log"), orders, inputs.marketplaces
    )


ORDERS_IN_CALL_WINDOW_SQL = f"""
WITH {CURRENT_ORDERS}, {_RESOLVED_CALLS},
windows AS (
    SELECT *, {midnight("snapshot_date")} AS starts, {midnight("snapshot_date + 1")} AS ends
    FROM resolved_calls WHERE route = 'daily')
SELECT call_id, amazon_order_id, windows.snapshot_date, marketplaces.country,
       if(filter_mode ILIKE 'last%', updated_at, created_at) AS matched_at
FROM windows JOIN marketplaces USING (scope) JOIN current_orders USING (seller_id, marketplace_id)
WHERE starts <= matched_at AND matched_at < ends
"""


def orders_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and first five order IDs in each preview call's window."""
    inputs = Inputs(spark, data_dir)
    orders = current_orders(inputs.read("order_feed"))
    return calls.preview_orders(inputs.read("trigger_log"), orders, inputs.marketplaces)


ORDERS_PREVIEW_JOB_SQL = f"""
WITH {CURRENT_ORDERS}, {_RESOLVED_CALLS},
windows AS (
    SELECT call_id, seller_id, scope, known_scope AS ok,
           if(ok, coalesce(created_after, {midnight("snapshot_date")}), NULL) AS window_start,
           if(ok, {midnight("snapshot_date + 1")}, NULL) AS window_end
    FROM resolved_calls WHERE route = 'preview'),
found AS (
    SELECT call_id, list(amazon_order_id ORDER BY seq) AS ids
    FROM windows JOIN marketplaces USING (scope)
    JOIN current_orders USING (seller_id, marketplace_id)
    WHERE window_start <= created_at AND created_at < window_end GROUP BY call_id)
SELECT call_id, ok, window_start, window_end, if(ok, coalesce(len(ids), 0), NULL) AS orders_found,
       if(ok, coalesce(ids[1:5], []), NULL) AS first_order_ids
FROM windows LEFT JOIN found USING (call_id)
"""


def verify_run_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the release acceptance checks on the reply to every logged daily call."""
    daily_calls = Inputs(spark, data_dir).read("trigger_log").filter("route = 'daily'")
    return verify_replies(daily_calls).drop(*(set(daily_calls.columns) - {"call_id"}))


VERIFY_RUN_REPLIES_SQL = f"""
WITH replies AS (
    SELECT *, {json_object_sql("reply")} AS stated, debug_items OR NOT compact_reply AS detailed,
           stated -> '$.debug.order_items_by_country' AS by_country,
           coalesce(json_type(by_country) = 'OBJECT', false) AS has_countries,
           stated ->> '$.status' AS response_status,
           CASE WHEN coalesce(reply, '') = '' THEN 'EMPTY_BODY'
                WHEN stated IS NULL THEN 'JSON_DECODE_FAILED'
                WHEN (stated -> '$.ok')::VARCHAR IS DISTINCT FROM 'true'
                    OR (regexp_full_match((stated -> '$.status')::VARCHAR, '-?[0-9]+|"[0-9]+"')
                        AND try_cast(response_status AS HUGEINT) <> 200)
                    THEN 'RESPONSE_NOT_OK' END AS refusal
    FROM trigger_log WHERE route = 'daily'),
countries AS (
    SELECT call_id, detailed, unnest(json_keys(by_country)) AS country,
           unnest(json_extract(by_country, '$.*')) AS entry
    FROM replies WHERE has_countries),
violations AS (
    SELECT call_id, 'debug_order_items_by_country_present' AS name
    FROM replies WHERE detailed AND NOT has_countries
    UNION ALL
    SELECT call_id, 'debug_fields_' || country FROM countries
    WHERE detailed AND NOT list_has_all(coalesce(json_keys(entry), []), ['orders_in_batch',
        'items_fetched', 'items_after_filter', 'first_error', 'http_status', 'api_status'])
    UNION ALL
    SELECT call_id, 'units_sold_matches_items_after_filter' FROM replies
    WHERE has_countries AND (stated ->> '$.units_sold')::BIGINT <> (
        SELECT coalesce(sum((entry ->> '$.items_after_filter')::BIGINT), 0)
        FROM countries WHERE call_id = replies.call_id)
    UNION ALL
    SELECT call_id, 'items_rows_count_non_zero' FROM replies
    WHERE NOT dry AND (stated ->> '$.orders_count')::BIGINT > 0
        AND coalesce((stated ->> '$.items_rows_count')::BIGINT, 0) <= 0),
failed AS (SELECT call_id, list(name ORDER BY name) AS names FROM violations GROUP BY call_id)
SELECT call_id, coalesce(refusal, if(names IS NULL, 'OK', 'ASSERTION_FAILED')) AS verdict,
       if(refusal IS NULL, coalesce(names, []), []) AS failed_assertions, response_status,
       stated ->> '$.stage' AS response_stage, stated ->> '$.run_id' AS response_run_id
FROM replies LEFT JOIN failed USING (call_id)
"""
