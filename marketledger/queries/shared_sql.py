"""Shared SQL expressions and common table expressions (CTEs) used by the queries."""

_WHITESPACE_PATTERN = r"[\s\p{Z}\x0b\x1c-\x1f\x85]+"


def strip_whitespace_sql(text: str) -> str:
    """Return SQL that trims surrounding whitespace and converts null to an empty string."""
    return f"regexp_replace(coalesce({text}, ''), '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def canceled(status: str) -> str:
    """Return a SQL predicate that matches canceled order statuses."""
    return f"lower(coalesce({status}, '')) IN ('canceled', 'cancelled')"


def non_amazon(channel: str) -> str:
    """Return a SQL predicate that matches non-Amazon sales channels."""
    return f"({strip_whitespace_sql(channel)} <> '' AND NOT starts_with(lower({strip_whitespace_sql(channel)}), 'amazon'))"


def json_object_sql(text: str) -> str:
    """Return SQL that parses text as a JSON object, yielding null for anything else."""
    json_expr = f"try_cast({text} AS JSON)"
    return f"CASE WHEN json_type({json_expr}) = 'OBJECT' THEN {json_expr} END"


def quantity(record: str, path: str) -> str:
    """Return SQL that extracts a JSON quantity: 0 if missing or empty, null if not numeric."""
    text = f"({record} ->> '$.{path}')"
    return f"""CASE
        WHEN coalesce({text}, '') = '' THEN 0
        WHEN json_type({record}, '$.{path}') = 'DOUBLE'
            THEN trunc(try_cast({text} AS DOUBLE))::BIGINT
        WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END"""


def local_date_sql(timestamp: str, time_zone: str = "time_zone") -> str:
    """Return SQL for a timestamp's local date, using UTC if the time zone is null."""
    return f"timezone(coalesce({time_zone}, 'UTC'), {timestamp})::DATE"


def midnight(day: str) -> str:
    """Return SQL for the start-of-day timestamp in the ``time_zone`` column's time zone."""
    return f"timezone(time_zone, ({day})::TIMESTAMP)"


def region(scope: str) -> str:
    """Return SQL that maps an uppercase scope to its API region."""
    return f"""CASE WHEN {scope} = 'UK' THEN 'EU'
        WHEN {scope} IN ('US', 'CA', 'MX', 'BR', '') THEN 'NA' ELSE {scope} END"""


SCOPES = "scopes AS (SELECT DISTINCT scope, time_zone, inv_pool FROM marketplaces)"

# Deduplicated responses with unwrapped payloads (the decoded CTE) and their exploded records.
PARSED_RESPONSES = f"""RECURSIVE
responses AS (
    SELECT DISTINCT *, coalesce(http_status, 0) AS status,
           coalesce(http_status, 0) BETWEEN 200 AND 299 AS ok
    FROM api_responses),
layers AS (
    SELECT run_id, endpoint, request_key, page_no, 0 AS wrap_depth,
           CASE WHEN ok THEN {json_object_sql("body")} END AS payload
    FROM responses
    UNION ALL
    SELECT run_id, endpoint, request_key, page_no, wrap_depth + 1, payload -> '$.payload'
    FROM layers WHERE json_type(payload, '$.payload') = 'OBJECT'),
decoded AS (
    SELECT *, payload IS NOT NULL AS usable,
           coalesce(list_sort(json_keys(payload)), []) AS payload_keys,
           coalesce(json_extract(payload, '$.' || CASE endpoint
               WHEN 'order_items' THEN 'OrderItems' WHEN 'fba' THEN 'inventorySummaries'
               WHEN 'awd' THEN 'listingInventory' ELSE 'Orders' END)::JSON[], []) AS listed,
           coalesce(json_extract_string(payload,
               if(endpoint IN ('fba', 'awd'), '$.nextToken', '$.NextToken')), '') AS token
    FROM responses JOIN layers USING (run_id, endpoint, request_key, page_no)
    QUALIFY wrap_depth = max(wrap_depth) OVER (
        PARTITION BY run_id, endpoint, request_key, page_no)),
records AS (
    SELECT run_id, endpoint, request_key, page_no, snapshot_date,
           generate_subscripts(listed, 1)::INTEGER AS place, unnest(listed) AS record
    FROM decoded)"""

# Sales runs, their landed order lines, and order occurrences with line counts and units.
LANDED_SALES = f"""{PARSED_RESPONSES},
sales_runs AS (SELECT * FROM sync_runs WHERE job = 'sales'),
lines AS (
    SELECT run_id, request_key AS amazon_order_id, page_no AS item_page_no, place AS item_pos,
           record ->> '$.ASIN' AS asin, record ->> '$.SellerSKU' AS seller_sku, record AS item,
           {quantity("record", "QuantityOrdered")} AS quantity_ordered,
           greatest(0, coalesce(quantity_ordered, 0)
               - coalesce({quantity("record", "QuantityCancelled")}, 0)) AS units
    FROM records WHERE endpoint = 'order_items'),
elements AS (
    SELECT run_id, scope, page_no, place AS order_pos, [page_no, place] AS seq, record,
           record ->> '$.AmazonOrderId' AS amazon_order_id,
           record ->> '$.MarketplaceId' AS marketplace_id,
           coalesce(record ->> '$.OrderStatus', '') AS order_status,
           {canceled("order_status")} AS canceled,
           {non_amazon("record ->> '$.SalesChannel'")} AS non_amazon
    FROM records JOIN sales_runs USING (run_id) WHERE endpoint = 'orders'),
occurrences AS (
    SELECT elements.*, NOT (canceled OR non_amazon) AS is_valid,
           coalesce(country, 'UNK') AS country, coalesce(line_count, 0) AS line_count,
           if(is_valid, coalesce(order_units, 0), 0)::BIGINT AS units_sold
    FROM elements
    LEFT JOIN marketplaces USING (scope, marketplace_id)
    LEFT JOIN (SELECT run_id, amazon_order_id, count(*) AS line_count, sum(units) AS order_units
               FROM lines GROUP BY ALL) USING (run_id, amazon_order_id)
    WHERE amazon_order_id <> '' AND marketplace_id <> ''),
item_faults AS (
    SELECT run_id, request_key AS amazon_order_id, page_no,
           http_status, status, payload_keys, usable,
           CASE WHEN NOT ok THEN 'http_error'
                WHEN NOT usable THEN 'not_json_object'
                WHEN NOT list_contains(payload_keys, 'OrderItems') THEN 'items_key_missing'
                WHEN EXISTS (FROM lines WHERE lines.run_id = decoded.run_id
                    AND lines.amazon_order_id = request_key AND item_page_no = page_no
                    AND quantity_ordered IS NULL) THEN 'bad_quantity' END AS fault
    FROM decoded WHERE endpoint = 'order_items'),
failed_orders AS (
    SELECT run_id, amazon_order_id, marketplace_id, country,
           coalesce(fault, 'no_response') AS reason, page_no, status, payload_keys
    FROM (SELECT DISTINCT run_id, amazon_order_id, marketplace_id, country FROM occurrences)
    LEFT JOIN item_faults USING (run_id, amazon_order_id)
    WHERE fault IS NOT NULL OR page_no IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, amazon_order_id, marketplace_id ORDER BY page_no) = 1),
run_totals AS (
    SELECT sales_runs.*,
           count(DISTINCT (amazon_order_id, marketplace_id)) FILTER (is_valid) AS orders_count,
           count(DISTINCT (amazon_order_id, marketplace_id)) FILTER (canceled)
               AS excluded_canceled_orders,
           count(*) FILTER (non_amazon) AS excluded_non_amazon_orders,
           count(amazon_order_id) AS parsed_orders_len,
           coalesce(sum(units_sold), 0)::BIGINT AS units_sold,
           coalesce(sum(line_count), 0)::BIGINT AS items_rows_count
    FROM sales_runs LEFT JOIN occurrences USING (run_id) GROUP BY ALL),
run_stages AS (
    SELECT *, CASE
        WHEN run_id NOT IN (SELECT run_id FROM decoded WHERE endpoint = 'orders'
                            GROUP BY run_id HAVING bool_and(usable)) THEN 'orders_list'
        WHEN run_id IN (SELECT run_id FROM failed_orders) THEN 'fetch_order_items'
        WHEN NOT dry AND orders_count > 0 AND items_rows_count = 0 THEN 'order_items'
        ELSE 'complete' END AS stage
    FROM run_totals)"""

# Per-country rows and the EU total for each sales run.
LANDED_COUNTRY_SALES = f"""{LANDED_SALES},
sold AS (
    SELECT run_id, country, arg_min(marketplace_id, seq) AS marketplace_id,
           count(DISTINCT (amazon_order_id, marketplace_id)) AS orders, sum(units_sold) AS units
    FROM occurrences WHERE is_valid GROUP BY run_id, country),
reported AS (
    SELECT run_id, country, marketplace_id, orders, units
    FROM (SELECT run_id, country, marketplace_id FROM sales_runs JOIN marketplaces USING (scope))
    FULL JOIN sold USING (run_id, country, marketplace_id)
    UNION ALL
    SELECT run_id, 'EU', '__ALL__', orders_count, units_sold FROM run_totals WHERE scope = 'EU'),
run_countries AS (
    SELECT run_id, country AS country_code, marketplace_id, coalesce(orders, 0) AS orders_count,
           coalesce(units, 0)::BIGINT AS units_sold,
           excluded_canceled_orders, excluded_non_amazon_orders
    FROM reported JOIN run_totals USING (run_id))"""

# The latest state of each order in the typed feed with its local date, and deduplicated lines.
CURRENT_ORDERS = f"""{SCOPES},
current_orders AS (
    SELECT order_feed.*, scopes.time_zone, coalesce(country, 'UNK') AS country,
           {local_date_sql("created_at", "scopes.time_zone")} AS snapshot_date,
           {canceled("order_status")} AS canceled, {non_amazon("sales_channel")} AS non_amazon,
           NOT (canceled OR non_amazon) AS is_valid
    FROM order_feed
    LEFT JOIN scopes USING (scope) LEFT JOIN marketplaces USING (scope, marketplace_id)
    WHERE amazon_order_id <> '' AND marketplace_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY amazon_order_id ORDER BY updated_at DESC, seq DESC) = 1),
lines AS (
    SELECT DISTINCT * EXCLUDE (seller_id), seller_id AS line_seller_id,
           greatest(0, coalesce(quantity_ordered, 0) - coalesce(quantity_cancelled, 0)) AS units
    FROM order_lines)"""


def with_response_filter(condition: str, statement: str) -> str:
    """Rewrite a query built on ``PARSED_RESPONSES`` to filter responses by ``condition``.

    The condition may also reference the ``started_at`` column of the response's run.
    """
    filtered_source = f"""FROM (SELECT api_responses.* FROM api_responses
        LEFT JOIN (SELECT run_id, started_at FROM sync_runs) USING (run_id) WHERE {condition})"""
    return statement.replace("FROM api_responses", filtered_source)


CURRENT_COUNTRY_SALES = """
country_sales AS (
    SELECT * FROM daily_agg_history WHERE country_code <> 'EU' AND marketplace_id <> '__ALL__'
    QUALIFY row_number() OVER (
        PARTITION BY seller_id, scope, snapshot_date, country_code, marketplace_id
        ORDER BY ingested_at DESC, run_id DESC) = 1)"""

CURRENT_ASIN_SALES = """
asin_sales AS (
    SELECT DISTINCT * FROM asin_daily_history
    QUALIFY rank() OVER (
        PARTITION BY seller_id, scope, snapshot_date ORDER BY ingested_at DESC, run_id DESC) = 1)"""

# One stock snapshot per seller, pool, product and day, taken from that day's latest run.
STOCK_SNAPSHOTS = """
observations AS (
    SELECT seller_id, inv_pool, asin, snapshot_date,
           sum(qty_available)::BIGINT AS qty_available, sum(qty_inbound)::BIGINT AS qty_inbound
    FROM (FROM stock_history QUALIFY rank() OVER (
        PARTITION BY seller_id, inv_pool, snapshot_date ORDER BY ingested_at DESC, run_id DESC) = 1)
    WHERE asin <> '' GROUP BY ALL)"""
