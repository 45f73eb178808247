"""Streaming jobs that replay the stored tables and run until all available data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketledger.plans.publishing import publish_warehouse
from marketledger.plans.views import COUNTRY_VIEW, TOTAL_VIEW
from marketledger.plans.warehouse import Warehouse
from marketledger.queries.shared_sql import (
    CURRENT_COUNTRY_SALES,
    CURRENT_ORDERS,
    LANDED_COUNTRY_SALES,
    LANDED_SALES,
    STOCK_SNAPSHOTS,
    SCOPES,
    local_date_sql,
)
from marketledger.sources.inputs import Inputs
from marketledger.streaming import api_health, orders, sales, stock
from marketledger.streaming.runner import replay


def stream_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh daily sales as responses arrive and return each day's latest successful run."""
    inputs = Inputs(spark, data_dir)
    refresh = sales.DailyRefresh(inputs.marketplaces, Warehouse.scratch(spark))
    refresh.run(replay(inputs, "sync_runs"), replay(inputs, "api_responses"))
    return refresh.current_days()


STREAM_DAILY_REFRESH_SQL = f"""
WITH {LANDED_SALES}
SELECT DISTINCT ON (seller_id, scope, snapshot_date)
       seller_id, scope, snapshot_date, run_id, orders_count, units_sold
FROM run_stages WHERE stage = 'complete' AND NOT dry ORDER BY started_at DESC, run_id DESC
"""


def stream_sales_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed runs into a copy of the history and union both latest-sales views over it."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.copy_in("orders_daily_agg", inputs.read("daily_agg_history"))
    dataset = publish_warehouse(warehouse, warehouse.dataset_name)
    refresh = sales.DailyRefresh(inputs.marketplaces, warehouse)
    refresh.run(replay(inputs, "sync_runs"), replay(inputs, "api_responses"))
    key_cols = "seller_id, scope, snapshot_date, country, marketplace_id"
    country_view, total_view = map(dataset.qualified, (COUNTRY_VIEW, TOTAL_VIEW))
    return spark.sql(
        f"""
        SELECT {key_cols}, 'country' AS view_name, * EXCEPT ({key_cols}) FROM {country_view}
        UNION ALL
        SELECT {key_cols}, 'total' AS view_name, * EXCEPT ({key_cols}) FROM {total_view}"""
    )


STREAM_SALES_VIEWS_JOB_SQL = f"""
WITH {LANDED_COUNTRY_SALES},
stored AS (
    FROM daily_agg_history
    UNION ALL BY NAME
    SELECT run_countries.*, seller_id, scope, snapshot_date, filter_mode, started_at AS ingested_at
    FROM run_countries JOIN run_stages USING (run_id)
    WHERE stage = 'complete' AND NOT dry AND run_id NOT IN (SELECT run_id FROM daily_agg_history))
SELECT DISTINCT ON (seller_id, scope, snapshot_date, country_code, marketplace_id)
       seller_id, scope, snapshot_date, country_code AS country, marketplace_id,
       if(country_code = 'EU', 'total', 'country') AS view_name, run_id, ingested_at,
       orders_count, units_sold, filter_mode, excluded_canceled_orders, excluded_non_amazon_orders
FROM stored WHERE (country_code = 'EU') = (marketplace_id = '__ALL__')
ORDER BY ingested_at DESC, run_id DESC
"""


def stream_latest_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest daily sales per country as runs are appended to the history."""
    history_stream = replay(Inputs(spark, data_dir), "daily_agg_history")
    return sales.maintain_latest_country_sales(history_stream, Warehouse.scratch(spark))


STREAM_LATEST_COUNTRY_SALES_SQL = f"""
WITH {CURRENT_COUNTRY_SALES}
SELECT seller_id, scope, snapshot_date, country_code AS country, marketplace_id, run_id,
       ingested_at, orders_count, units_sold, versions
FROM country_sales NATURAL JOIN (
    SELECT seller_id, scope, snapshot_date, country_code, marketplace_id,
           count(DISTINCT run_id) AS versions
    FROM daily_agg_history GROUP BY ALL)
"""


def stream_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each order missing from the checkpoint table exactly once per seller, scope and day."""
    inputs = Inputs(spark, data_dir)
    feed = replay(inputs, "order_feed")
    checkpoint_df = inputs.read("orders_checkpoint")
    return orders.emit_new_orders(
        feed, checkpoint_df, inputs.marketplaces, Warehouse.scratch(spark)
    )


# All feed events for new orders. For each order, the stream emits the first event it processes.
NEW_ORDER_SIGHTINGS_SQL = f"""
WITH {SCOPES},
sightings AS (
    SELECT seller_id, scope, {local_date_sql("created_at")} AS snapshot_date,
           amazon_order_id AS order_id, seq
    FROM order_feed LEFT JOIN scopes USING (scope)
    WHERE amazon_order_id <> '' AND marketplace_id <> '')
SELECT * FROM sightings
ANTI JOIN orders_checkpoint USING (seller_id, scope, snapshot_date, order_id)
"""


def stream_live_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live counts of valid, canceled and non-Amazon orders per country and local date."""
    inputs = Inputs(spark, data_dir)
    feed = replay(inputs, "order_feed")
    return orders.maintain_live_order_counts(
        feed, inputs.marketplaces, Warehouse.scratch(spark)
    )


STREAM_LIVE_ORDER_COUNTS_SQL = f"""
WITH {CURRENT_ORDERS}
SELECT seller_id, scope, snapshot_date, country, count(*) FILTER (is_valid) AS orders_count,
       count(*) FILTER (canceled) AS canceled_orders,
       count(*) FILTER (non_amazon) AS non_amazon_orders
FROM current_orders GROUP BY ALL
"""


def stream_orders_with_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to lines received within an hour of them and flag orders with no match."""
    inputs = Inputs(spark, data_dir)
    feed = replay(inputs, "order_feed")
    lines = replay(inputs, "order_lines")
    return orders.match_orders_with_lines(feed, lines, Warehouse.scratch(spark))


STREAM_ORDERS_WITH_LINES_SQL = f"""
WITH {CURRENT_ORDERS},
first_sightings AS (
    SELECT amazon_order_id AS order_id, min(received_at) AS first_received_at
    FROM order_feed WHERE amazon_order_id <> '' GROUP BY ALL)
SELECT order_id AS amazon_order_id, first_received_at, count(order_item_id) AS timely_lines,
       coalesce(sum(units), 0)::BIGINT AS timely_units, timely_lines = 0 AS items_missing
FROM first_sightings LEFT JOIN lines ON lines.amazon_order_id = order_id
    AND abs(epoch_us(received_at) - epoch_us(first_received_at)) <= 3600000000
GROUP BY order_id, first_received_at
"""


def stream_api_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track API failures and throttling per scope and endpoint over a one-hour sliding window."""
    responses = replay(Inputs(spark, data_dir), "api_responses")
    return api_health.maintain_error_rates(responses, Warehouse.scratch(spark))


STREAM_API_ERROR_RATES_SQL = """
WITH windowed AS (
    SELECT scope, endpoint, coalesce(http_status, 0) AS status,
           to_timestamp((floor(epoch(landed_at) / 900) - unnest([0, 1, 2, 3])) * 900)
               AS window_start
    FROM (SELECT DISTINCT * FROM api_responses))
SELECT window_start, scope, endpoint, count(*) AS responses,
       count(*) FILTER (status NOT BETWEEN 200 AND 299) AS failed,
       count(*) FILTER (status IN (429, 503, 504)) AS retryable,
       count(*) FILTER (status IN (401, 403)) AS denied, failed / responses AS failure_rate
FROM windowed GROUP BY window_start, scope, endpoint
"""


def stream_stock_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit sold-out and restocked events per product and pool as stock snapshots arrive."""
    snapshots = replay(Inputs(spark, data_dir), "stock_history")
    return stock.maintain_stock_transitions(snapshots, Warehouse.scratch(spark))


STREAM_STOCK_TRANSITIONS_SQL = f"""
WITH {STOCK_SNAPSHOTS}
SELECT seller_id, inv_pool, asin, snapshot_date,
       if(qty_available > 0, 'restocked', 'sold_out') AS transition,
       lag(snapshot_date) OVER series AS previous_date, qty_available,
       lag(qty_available) OVER series AS previous_qty
FROM observations
WINDOW series AS (PARTITION BY seller_id, inv_pool, asin ORDER BY snapshot_date)
QUALIFY (qty_available > 0) <> (previous_qty > 0)
"""
