"""Queries and jobs over the typed order feed and order lines."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketledger.operators import baskets, order_sales, processed_orders
from marketledger.operators.order_feed import (
    current_orders,
    build_status_periods,
    with_local_day,
)
from marketledger.operators.product_families import build_asin_families
from marketledger.plans import backfill
from marketledger.plans.current_state import current_orders_table, merge_order_delivery
from marketledger.plans.order_facts import load_order_facts
from marketledger.plans.restatement import restate_changed_days, restated_days
from marketledger.plans.warehouse import Warehouse
from marketledger.queries.shared_sql import (
    CURRENT_ORDERS,
    canceled,
    local_date_sql,
    non_amazon,
    region,
    strip_whitespace_sql,
)
from marketledger.sources.inputs import Inputs
from marketledger.sources.schemas import DAY_KEY

DELIVERY_CUTOFFS = (
    datetime(2026, 3, 16, tzinfo=UTC),
    datetime(2026, 3, 26, tzinfo=UTC),
)


def backfill_asin_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return all daily ASIN sales, dating each order in its scope's time zone."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    asin_sales = backfill.backfill_asin_sales(
        inputs, warehouse, run_id=str(uuid.uuid4())
    )
    return asin_sales.drop("run_id", "ingested_at", "excluded_non_amazon_orders")


BACKFILL_ASIN_SALES_SQL = f"""
WITH {CURRENT_ORDERS}
SELECT seller_id, scope, snapshot_date, marketplace_id, asin, country,
       count(DISTINCT amazon_order_id) FILTER (is_valid) AS orders_count,
       sum(if(is_valid, units, 0))::BIGINT AS units_sold,
       count(DISTINCT amazon_order_id) FILTER (canceled) AS canceled_orders
FROM current_orders JOIN lines USING (amazon_order_id) WHERE asin <> '' GROUP BY ALL
"""


def bucketed_asin_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ASIN sales from input copies bucketed by order ID to avoid a shuffle in the join."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    backfill.bucket_orders(inputs, warehouse)
    asin_sales = backfill.backfill_asin_sales(
        inputs, warehouse, run_id=str(uuid.uuid4())
    )
    return asin_sales.drop("run_id", "ingested_at", "excluded_non_amazon_orders")


BUCKETED_ASIN_BACKFILL_SQL = BACKFILL_ASIN_SALES_SQL


def backfill_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return all daily country sales, by creation date and by last update date."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    country_sales = backfill.backfill_country_sales(
        inputs, warehouse, run_id=str(uuid.uuid4())
    )
    return country_sales.select(
        "filter_mode", *DAY_KEY, "country_code", "orders_count", "units_sold"
    )


BACKFILL_COUNTRY_SALES_SQL = f"""
WITH {CURRENT_ORDERS},
dated AS (
    SELECT unnest(['Created', 'LastUpdated']) AS filter_mode, seller_id, scope,
           unnest([snapshot_date, {local_date_sql("updated_at")}]) AS snapshot_date, country, is_valid,
           (SELECT coalesce(sum(units), 0) FROM lines
            WHERE amazon_order_id = current_orders.amazon_order_id) AS units
    FROM current_orders),
counted AS (
    SELECT filter_mode, seller_id, scope, snapshot_date, country, 1 AS orders, units
    FROM dated WHERE is_valid
    UNION ALL
    SELECT filter_mode, seller_id, scope, snapshot_date, 'EU',
           is_valid::INTEGER, if(is_valid, units, 0)
    FROM dated WHERE scope = 'EU'
    UNION ALL
    SELECT filter_mode, seller_id, scope, snapshot_date, marketplaces.country, 0, 0
    FROM dated JOIN marketplaces USING (scope))
SELECT filter_mode, seller_id, scope, snapshot_date, country AS country_code,
       sum(orders)::BIGINT AS orders_count, sum(units)::BIGINT AS units_sold
FROM counted GROUP BY ALL
"""


def sliced_country_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all daily country sales in four-week slices, reading only each slice's files."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    backfill_fn = backfill.backfill_country_sales
    run_id = str(uuid.uuid4())
    country_sales = backfill.backfill_in_slices(
        backfill_fn, inputs, warehouse, run_id, slice_days=28
    )
    return country_sales.select(
        "filter_mode", *DAY_KEY, "country_code", "orders_count", "units_sold"
    )


SLICED_COUNTRY_BACKFILL_SQL = BACKFILL_COUNTRY_SALES_SQL


def order_line_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per seller that sales jobs silently drop, clamp or map to an unknown country."""
    return backfill.check_order_lines(Inputs(spark, data_dir), Warehouse.scratch(spark))


ORDER_LINE_INTEGRITY_SQL = f"""
WITH {CURRENT_ORDERS},
findings(seller_id, issue) AS (
    SELECT seller_id, 'keyless_order_row' FROM order_feed
    WHERE coalesce(amazon_order_id, '') = '' OR coalesce(marketplace_id, '') = ''
    UNION ALL SELECT seller_id, 'unknown_marketplace' FROM current_orders WHERE country = 'UNK'
    UNION ALL SELECT seller_id, 'order_without_lines'
    FROM current_orders ANTI JOIN lines USING (amazon_order_id)
    UNION ALL SELECT line_seller_id, 'line_without_order'
    FROM lines ANTI JOIN current_orders USING (amazon_order_id)
    UNION ALL SELECT line_seller_id, 'line_without_asin' FROM lines WHERE coalesce(asin, '') = ''
    UNION ALL SELECT line_seller_id, 'quantity_missing' FROM lines WHERE quantity_ordered IS NULL
    UNION ALL SELECT line_seller_id, 'over_cancelled' FROM lines
    WHERE coalesce(quantity_cancelled, 0) > coalesce(quantity_ordered, 0))
SELECT seller_id, issue, count(*) AS affected FROM findings GROUP BY ALL
"""


def incremental_order_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts for orders missing from the checkpoint and mark those orders as processed."""
    return load_order_facts(Inputs(spark, data_dir), Warehouse.scratch(spark)).drop(
        "ingested_at"
    )


INCREMENTAL_ORDER_FACTS_JOB_SQL = f"""
WITH {CURRENT_ORDERS}
SELECT order_id, asin, seller_id, scope, snapshot_date, {region("upper(scope)")} AS region,
       marketplace_id, coalesce(sum(quantity_ordered), 0)::BIGINT AS ordered_units,
       sum(item_price.amount)::DECIMAL(18, 2) AS item_revenue,
       if(count(DISTINCT item_price.currency) = 1, max(item_price.currency), NULL) AS currency
FROM (SELECT *, amazon_order_id AS order_id FROM current_orders)
ANTI JOIN orders_checkpoint USING (seller_id, scope, snapshot_date, order_id)
JOIN lines USING (amazon_order_id)
WHERE asin <> '' GROUP BY ALL
"""


def processed_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order IDs marked as processed for each seller, scope and day."""
    return processed_orders.processed_order_ids(
        Inputs(spark, data_dir).read("orders_checkpoint")
    )


PROCESSED_ORDER_IDS_SQL = """
SELECT DISTINCT seller_id, scope, snapshot_date, order_id FROM orders_checkpoint
"""


def unprocessed_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed orders, unprocessed orders and unmatched checkpoint entries per day."""
    inputs = Inputs(spark, data_dir)
    orders = with_local_day(
        current_orders(inputs.read("order_feed")), inputs.marketplaces
    )
    return processed_orders.compute_order_backlog(
        orders, inputs.read("orders_checkpoint")
    )


UNPROCESSED_ORDER_BACKLOG_SQL = f"""
WITH {CURRENT_ORDERS},
marks AS (
    SELECT DISTINCT seller_id, scope, snapshot_date, order_id, order_id AS amazon_order_id
    FROM orders_checkpoint)
SELECT seller_id, scope, snapshot_date, count(seq) AS orders_total,
       count(order_id) AS processed_ids, count(*) FILTER (order_id IS NULL) AS new_orders_count,
       count(*) FILTER (seq IS NULL) AS unmatched_marks
FROM current_orders FULL JOIN marks USING (seller_id, scope, snapshot_date, amazon_order_id)
GROUP BY ALL
"""


def days_needing_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days with orders that were updated or canceled after being processed."""
    inputs = Inputs(spark, data_dir)
    return processed_orders.days_needing_rerun(
        inputs.read("order_feed"), inputs.read("orders_checkpoint")
    )


DAYS_NEEDING_RERUN_SQL = f"""
WITH marks AS (
    SELECT seller_id, scope, snapshot_date, order_id, max(processed_at) AS processed_at
    FROM orders_checkpoint GROUP BY ALL),
states AS (
    SELECT seller_id, amazon_order_id AS order_id, updated_at, seq,
           {canceled("order_status")} AS canceled
    FROM order_feed WHERE amazon_order_id <> ''),
judged AS (
    SELECT marks.*, max(updated_at) FILTER (updated_at > processed_at) AS changed_at,
           arg_max(canceled, (updated_at, seq)) AS canceled_now,
           arg_max(canceled, (updated_at, seq)) FILTER (updated_at <= processed_at) AS canceled_then
    FROM marks LEFT JOIN states USING (seller_id, order_id) GROUP BY ALL)
SELECT seller_id, scope, snapshot_date, count(*) AS marked_orders,
       count(changed_at) AS changed_orders,
       count(*) FILTER (canceled_now AND canceled_then IS NOT TRUE) AS newly_canceled_orders,
       max(changed_at) AS last_change_at
FROM judged GROUP BY ALL HAVING changed_orders > 0
"""


def upsert_current_orders(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Upsert the order feed into the current orders table in batches split by arrival time."""
    remaining_feed = Inputs(spark, data_dir).read("order_feed")
    warehouse = Warehouse.scratch(spark)
    for cutoff in cutoffs:
        has_arrived = F.col("received_at") < cutoff
        merge_order_delivery(remaining_feed.filter(has_arrived), warehouse)
        remaining_feed = remaining_feed.filter(~has_arrived)
    merge_order_delivery(remaining_feed, warehouse)
    return current_orders_table(warehouse).read()


UPSERT_CURRENT_ORDERS_SQL = """
SELECT amazon_order_id, seq, seller_id, scope, marketplace_id, order_status, sales_channel,
       created_at, updated_at,
       min(received_at) OVER (PARTITION BY amazon_order_id) AS first_received_at
FROM order_feed WHERE amazon_order_id <> '' AND marketplace_id <> ''
QUALIFY row_number() OVER (PARTITION BY amazon_order_id ORDER BY updated_at DESC, seq DESC) = 1
"""


def restate_changed_days_job(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Publish daily sales as of each cutoff, then in full, and return each load's restated days."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for cutoff in [*cutoffs, None]:
        restate_changed_days(inputs, warehouse, cutoff)
    return restated_days(warehouse).read()


RESTATE_CHANGED_DAYS_JOB_SQL = f"""
WITH {CURRENT_ORDERS},
loads(load_no, cutoff) AS (
    VALUES (1, '2026-03-16'::TIMESTAMPTZ), (2, '2026-03-26'), (3, 'infinity')),
known AS (
    SELECT DISTINCT ON (load_no, amazon_order_id) load_no, cutoff, order_feed.*,
           {local_date_sql("created_at", "time_zone")} AS snapshot_date
    FROM loads JOIN order_feed ON received_at < cutoff LEFT JOIN scopes USING (scope)
    WHERE amazon_order_id <> '' AND marketplace_id <> '' ORDER BY updated_at DESC, seq DESC),
figures AS (
    SELECT load_no, seller_id, scope, snapshot_date,
           count(DISTINCT known.amazon_order_id) AS orders, sum(units)::BIGINT AS units
    FROM known LEFT JOIN lines
      ON lines.amazon_order_id = known.amazon_order_id AND lines.received_at < cutoff
    WHERE NOT ({canceled("order_status")} OR {non_amazon("sales_channel")}) GROUP BY ALL)
SELECT load_no, seller_id, scope, snapshot_date,
       coalesce(orders, 0) AS orders_count, coalesce(units, 0) AS units_sold,
       orders_count - coalesce(lag(orders) OVER versions, 0) AS orders_delta,
       units_sold - coalesce(lag(units) OVER versions, 0) AS units_delta
FROM (SELECT DISTINCT seller_id, scope, snapshot_date, unnest([1, 2, 3]) AS load_no FROM figures)
LEFT JOIN figures USING (load_no, seller_id, scope, snapshot_date)
WINDOW versions AS (PARTITION BY seller_id, scope, snapshot_date ORDER BY load_no)
QUALIFY orders_delta <> 0 OR units_delta <> 0
"""


def order_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status history (SCD Type 2) for point-in-time sales reporting."""
    return build_status_periods(Inputs(spark, data_dir).read("order_feed"))


ORDER_STATUS_PERIODS_SQL = f"""
WITH sightings AS (
    SELECT amazon_order_id, updated_at AS valid_from,
           arg_max(coalesce(nullif({strip_whitespace_sql("order_status")}, ''), 'UNKNOWN'), seq) AS status
    FROM order_feed WHERE amazon_order_id <> '' GROUP BY ALL),
changes AS (
    FROM sightings
    QUALIFY status IS DISTINCT FROM lag(status) OVER (
        PARTITION BY amazon_order_id ORDER BY valid_from))
SELECT amazon_order_id, (row_number() OVER turn)::INTEGER AS period_no, status, valid_from,
       lead(valid_from) OVER turn AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW turn AS (PARTITION BY amazon_order_id ORDER BY valid_from)
"""


def revenue_by_country_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly item revenue and average order value per country and currency."""
    inputs = Inputs(spark, data_dir)
    return order_sales.aggregate_weekly_revenue(
        *_read_orders_and_lines(inputs), inputs.marketplaces
    )


REVENUE_BY_COUNTRY_WEEK_SQL = f"""
WITH {CURRENT_ORDERS}
SELECT date_trunc('week', snapshot_date)::DATE AS week_start, scope, country,
       coalesce(item_price.currency, 'UNKNOWN') AS currency,
       count(DISTINCT amazon_order_id) AS orders_count,
       coalesce(sum(quantity_ordered), 0)::BIGINT AS ordered_units,
       coalesce(sum(item_price.amount), 0)::DECIMAL(28, 2) AS item_revenue,
       count(*) - count(item_price.amount) AS unpriced_lines,
       item_revenue::DOUBLE / orders_count AS average_order_value
FROM current_orders JOIN lines USING (amazon_order_id) WHERE is_valid GROUP BY 1, 2, 3, 4
"""


def asin_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ASIN's order cancellation rate and units lost to full or partial cancellation."""
    return order_sales.compute_cancellation_rates(
        *_read_orders_and_lines(Inputs(spark, data_dir))
    )


ASIN_CANCELLATION_RATES_SQL = f"""
WITH {CURRENT_ORDERS},
clamped AS (
    SELECT amazon_order_id, asin, greatest(coalesce(quantity_ordered, 0), 0) AS wanted,
           greatest(coalesce(quantity_cancelled, 0), 0) AS withdrawn
    FROM lines WHERE asin <> '')
SELECT asin, count(DISTINCT amazon_order_id) AS orders_total,
       count(DISTINCT amazon_order_id) FILTER (canceled) AS canceled_orders,
       canceled_orders / orders_total AS cancel_rate, count(DISTINCT seller_id) AS sellers,
       sum(wanted)::BIGINT AS units_ordered,
       sum(if(canceled, wanted, least(wanted, withdrawn)))::BIGINT AS units_lost
FROM current_orders JOIN clamped USING (amazon_order_id) GROUP BY asin
"""


def asins_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ASIN pairs that co-occur in at least three valid orders, with their lift."""
    return baskets.find_frequent_pairs(
        baskets.get_basket_items(*_read_orders_and_lines(Inputs(spark, data_dir)))
    )


ASINS_BOUGHT_TOGETHER_SQL = f"""
WITH {CURRENT_ORDERS},
items AS (
    SELECT *, count(*) OVER (PARTITION BY asin) AS baskets
    FROM (SELECT DISTINCT amazon_order_id, asin
          FROM current_orders JOIN lines USING (amazon_order_id) WHERE is_valid AND asin <> ''))
SELECT a.asin AS asin_a, b.asin AS asin_b, count(*) AS pair_orders,
       a.baskets AS orders_a, b.baskets AS orders_b,
       count(*) * (SELECT count(DISTINCT amazon_order_id) FROM items)
           / (a.baskets * b.baskets) AS lift
FROM items AS a JOIN items AS b USING (amazon_order_id) WHERE a.asin < b.asin
GROUP BY a.asin, b.asin, a.baskets, b.baskets HAVING count(*) >= 3
"""


def sku_asin_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ASINs connected by shared SKUs into families to preserve history across relistings."""
    return build_asin_families(Inputs(spark, data_dir).read("order_lines"))


SKU_ASIN_FAMILIES_SQL = """
WITH RECURSIVE
listings AS (SELECT DISTINCT seller_id, seller_sku, asin FROM order_lines WHERE asin <> ''),
links AS (
    SELECT a.asin AS here, b.asin AS there
    FROM listings AS a JOIN listings AS b USING (seller_id, seller_sku) WHERE seller_sku <> ''),
reachable AS (
    SELECT asin, asin AS relative FROM listings
    UNION SELECT asin, there FROM reachable JOIN links ON here = relative),
members AS (SELECT asin, min(relative) AS family_id FROM reachable GROUP BY asin),
families AS (
    SELECT family_id, count(DISTINCT asin) AS family_asins,
           count(DISTINCT (seller_id, seller_sku)) FILTER (seller_sku <> '') AS family_skus
    FROM members JOIN listings USING (asin) GROUP BY family_id)
SELECT * FROM members JOIN families USING (family_id)
"""


def _read_orders_and_lines(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    return current_orders(inputs.read("order_feed")), inputs.read("order_lines")
