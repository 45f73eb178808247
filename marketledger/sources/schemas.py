"""Input table schemas and key columns shared across the library."""

# The grain of a run: one seller, scope and day.
DAY_KEY = ["seller_id", "scope", "snapshot_date"]

# Sort key for the stored versions of a day. The run id breaks ties within the same second.
VERSION_KEY = ["ingested_at", "run_id"]

# Lineage columns added to every row written by a sales run.
LINEAGE = ["run_id", *DAY_KEY, "ingested_at"]

# Deduplication key for API responses.
RESPONSE_KEY = ["run_id", "endpoint", "request_key", "page_no"]

LINEAGE_COLUMNS = """
    run_id string, seller_id bigint, scope string, snapshot_date date, ingested_at timestamp"""

# Output tables of a sales run.
SALES_TABLES = ("orders_raw", "order_items_raw", "orders_daily_agg", "sales_asin_daily")

# Write statistics for a run, keyed by output table.
WRITES_TYPE = """map<string, struct<rows_built: bigint, inserted: bigint, failed: bigint,
    dropped_fields: array<string>, eu_all_failed: boolean>>"""

# The outcome of a sales run, which is committed together with its rows.
SALES_RUN_SCHEMA = f"""{LINEAGE_COLUMNS},
    dry boolean, ok boolean, stage string, status string, error string, orders_count bigint,
    units_sold bigint, items_rows_count bigint, exceeds_caps boolean, responses bigint,
    writes {WRITES_TYPE}, stored_rows map<string, bigint>,
    debug_items boolean, compact_reply boolean, reply string"""

# Output tables and outcome schema of an inventory run.
INVENTORY_TABLES = ("inventory_fba", "inventory_awd")
INVENTORY_RUN_SCHEMA = f"""{LINEAGE_COLUMNS},
    dry boolean, ok boolean, stage string, fba_rows_count bigint, awd_rows_count bigint,
    responses bigint, stored_rows map<string, bigint>"""

INPUT_SCHEMAS = {
    "marketplaces": """
        marketplace_id string, scope string, country string, time_zone string, inv_pool string""",
    "sync_runs": """
        run_id string, seller_id bigint, job string, scope string, snapshot_date date,
        started_at timestamp, filter_mode string, dry boolean, debug_items boolean,
        compact_reply boolean, max_pages int, max_orders int""",
    "api_responses": """
        run_id string, scope string, snapshot_date date, endpoint string, request_key string,
        page_no int, http_status int, request_id string, landed_at timestamp, body string""",
    "order_feed": """
        seq bigint, seller_id bigint, scope string, amazon_order_id string,
        marketplace_id string, order_status string, sales_channel string,
        fulfillment_channel string, payment_method string, created_at timestamp,
        updated_at timestamp, received_at timestamp""",
    "order_lines": """
        order_item_id bigint, seller_id bigint, amazon_order_id string, asin string,
        seller_sku string, title string, quantity_ordered bigint, quantity_cancelled bigint,
        item_price struct<amount: decimal(18, 2), currency: string>, received_at timestamp""",
    "orders_checkpoint": """
        order_id string, seller_id bigint, scope string, snapshot_date date, region string,
        processed_at timestamp""",
    "daily_agg_history": f"""{LINEAGE_COLUMNS},
        country_code string, marketplace_id string, orders_count bigint, units_sold bigint,
        filter_mode string, excluded_canceled_orders bigint, excluded_non_amazon_orders bigint""",
    "asin_daily_history": f"""{LINEAGE_COLUMNS},
        country string, marketplace_id string, asin string, orders_count bigint,
        units_sold bigint, canceled_orders bigint, excluded_non_amazon_orders bigint""",
    "order_items_history": f"""{LINEAGE_COLUMNS},
        amazon_order_id string, asin string, item_status string, raw_json_str string,
        seller_sku string, quantity_ordered bigint, country string, marketplace_id string""",
    "stock_history": """
        run_id string, seller_id bigint, inv_pool string, snapshot_date date,
        ingested_at timestamp, asin string, marketplace_id string, qty_available bigint,
        qty_inbound bigint, qty_reserved_total bigint, qty_reserved_customer_orders bigint,
        qty_reserved_effective bigint""",
    "insert_queue": """
        row_id bigint, seller_id bigint, run_id string, target_table string, row_index int,
        row_json string""",
    "trigger_log": """
        call_id bigint, seller_id bigint, route string, scope string, date_param string,
        filter_mode string, created_after timestamp, dry boolean, debug_items boolean,
        compact_reply boolean, called_at timestamp, reply string""",
}
