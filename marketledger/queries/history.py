"""Current-state views and table maintenance jobs for the append-only sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketledger.operators import history
from marketledger.operators.versions import get_oldest_batch
from marketledger.plans.current_state import merge_asin_runs
from marketledger.plans.item_maintenance import compact_items, repair_items
from marketledger.plans.queued_rows import append_strict, append_permissive
from marketledger.plans.views import create_country_view, create_total_view
from marketledger.plans.warehouse import Warehouse
from marketledger.queries.shared_sql import (
    CURRENT_ASIN_SALES,
    CURRENT_COUNTRY_SALES,
    json_object_sql,
    quantity,
)
from marketledger.sources.inputs import Inputs
from marketledger.sources.schemas import DAY_KEY, VERSION_KEY

_VIEW_COLUMNS = """
    seller_id, scope, snapshot_date, country_code AS country, marketplace_id, run_id, ingested_at,
    orders_count, units_sold, filter_mode, excluded_canceled_orders, excluded_non_amazon_orders"""


def sales_latest_country_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define and return the view of current daily sales per country."""
    return create_country_view(spark, Inputs(spark, data_dir).path("daily_agg_history"))


SALES_LATEST_COUNTRY_VIEW_SQL = f"""
WITH {CURRENT_COUNTRY_SALES}
SELECT {_VIEW_COLUMNS} FROM country_sales
"""


def sales_latest_total_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define and return the view of the current EU total per seller and day."""
    return create_total_view(spark, Inputs(spark, data_dir).path("daily_agg_history"))


SALES_LATEST_TOTAL_VIEW_SQL = f"""
SELECT DISTINCT ON (seller_id, scope, snapshot_date) {_VIEW_COLUMNS}
FROM daily_agg_history WHERE country_code = 'EU' AND marketplace_id = '__ALL__'
ORDER BY ingested_at DESC, run_id DESC
"""


def latest_asin_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ASIN sales rows from each day's most recently ingested batch."""
    return history.get_latest_batch(Inputs(spark, data_dir).read("asin_daily_history"))


LATEST_ASIN_BATCH_SQL = """
SELECT * FROM asin_daily_history
QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY seller_id, scope, snapshot_date)
"""


def restatement_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rerun's deltas against a country's previously published orders and units."""
    return history.restatements(Inputs(spark, data_dir).read("daily_agg_history"))


RESTATEMENT_DELTAS_SQL = """
SELECT run_id, country_code, seller_id, scope, snapshot_date, marketplace_id,
       lag(run_id) OVER turn AS previous_run_id,
       orders_count - lag(orders_count) OVER turn AS orders_delta,
       units_sold - lag(units_sold) OVER turn AS units_delta,
       (epoch_us(ingested_at) - lag(epoch_us(ingested_at)) OVER turn) // 1000000 AS seconds_later,
       filter_mode IS DISTINCT FROM lag(filter_mode) OVER turn AS mode_changed
FROM (SELECT DISTINCT * FROM daily_agg_history)
WINDOW turn AS (
    PARTITION BY seller_id, scope, snapshot_date, country_code, marketplace_id
    ORDER BY ingested_at, run_id)
QUALIFY orders_delta <> 0 OR units_delta <> 0
"""


def missing_day_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges with no stored run per seller and scope, as a backfill plan."""
    return history.missing_day_ranges(Inputs(spark, data_dir).read("daily_agg_history"))


MISSING_DAY_RANGES_SQL = """
WITH expected AS (
    SELECT seller_id, scope, unnest(generate_series(
        (SELECT min(snapshot_date) FROM daily_agg_history),
        (SELECT max(snapshot_date) FROM daily_agg_history), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT seller_id, scope FROM daily_agg_history)),
absent AS (
    SELECT *, day - row_number() OVER (PARTITION BY seller_id, scope ORDER BY day)::INTEGER AS gap
    FROM (FROM expected EXCEPT SELECT seller_id, scope, snapshot_date FROM daily_agg_history))
SELECT seller_id, scope, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS day_count
FROM absent GROUP BY seller_id, scope, gap
"""


def merge_latest_asin_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day's first ASIN sales batch, merge in the reruns, and return the change log."""
    runs = Inputs(spark, data_dir).read("asin_daily_history")
    warehouse = Warehouse.scratch(spark)
    merge_asin_runs(get_oldest_batch(runs, DAY_KEY, VERSION_KEY), warehouse)
    return merge_asin_runs(runs, warehouse)


MERGE_LATEST_ASIN_SALES_SQL = f"""
WITH {CURRENT_ASIN_SALES},
first_published AS (
    SELECT DISTINCT * FROM asin_daily_history
    QUALIFY rank() OVER (
        PARTITION BY seller_id, scope, snapshot_date ORDER BY ingested_at, run_id) = 1)
SELECT seller_id, scope, snapshot_date, marketplace_id, asin,
       CASE WHEN earlier.run_id IS NULL THEN 'insert' WHEN later.run_id IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       later.orders_count, later.units_sold, later.canceled_orders,
       earlier.units_sold AS old_units_sold
FROM first_published AS earlier
FULL JOIN asin_sales AS later USING (seller_id, scope, snapshot_date, marketplace_id, asin)
WHERE (earlier.orders_count, earlier.units_sold, earlier.canceled_orders)
    IS DISTINCT FROM (later.orders_count, later.units_sold, later.canceled_orders)
"""


def compact_item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the item table into each day's latest run and an archive; return both row counts."""
    items = Inputs(spark, data_dir).read("order_items_history")
    return compact_items(items, Warehouse.scratch(spark))


COMPACT_ITEM_HISTORY_SQL = """
WITH versions AS (
    SELECT seller_id, scope, snapshot_date, ingested_at, run_id, count(*) AS size
    FROM order_items_history GROUP BY ALL)
SELECT seller_id, scope, snapshot_date, arg_max(run_id, (ingested_at, run_id)) AS kept_run_id,
       arg_max(size, (ingested_at, run_id)) AS kept_rows,
       (sum(size) - kept_rows)::BIGINT AS archived_rows, count(*) - 1 AS archived_versions
FROM versions GROUP BY seller_id, scope, snapshot_date
"""


def recover_migrated_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a repaired copy of the item table and return the backfilled legacy rows."""
    items = Inputs(spark, data_dir).read("order_items_history")
    return repair_items(items, Warehouse.scratch(spark)).select(
        *["run_id", "seller_id", "amazon_order_id", "asin"],
        *["seller_sku", "quantity_ordered", "marketplace_id", "country"],
    )


RECOVER_MIGRATED_COLUMNS_SQL = f"""
WITH old_rows AS (
    SELECT run_id, seller_id, amazon_order_id, asin, {json_object_sql("raw_json_str")} AS record
    FROM order_items_history WHERE marketplace_id IS NULL),
donors AS (
    SELECT DISTINCT ON (seller_id, amazon_order_id)
           seller_id, amazon_order_id, marketplace_id, country
    FROM order_items_history WHERE marketplace_id IS NOT NULL AND country IS NOT NULL
    ORDER BY ingested_at DESC, run_id DESC, marketplace_id DESC, country DESC)
SELECT run_id, seller_id, amazon_order_id, asin, record ->> '$.SellerSKU' AS seller_sku,
       if(record IS NULL, NULL, {quantity("record", "QuantityOrdered")}) AS quantity_ordered,
       marketplace_id, country
FROM old_rows LEFT JOIN donors USING (seller_id, amazon_order_id)
"""


def _build_queue_validation_sql(table: str) -> str:
    """Build CTEs that deduplicate a table's queued rows and flag unknown fields and invalid values."""
    return f"""
    targets AS (SELECT column_name AS name, column_type AS type FROM (DESCRIBE {table})),
    queued AS (
        SELECT DISTINCT row_id, run_id, row_index, {json_object_sql("row_json")} AS given
        FROM insert_queue WHERE target_table = '{table}'),
    cells AS (
        SELECT row_id, unnest(json_keys(given)) AS name, unnest(json_type(given, '$.*')) AS kind,
               unnest(json_extract_string(given, '$.*')) AS text
        FROM queued),
    checks AS (
        SELECT row_id, list(name) FILTER (type IS NULL) AS unknown_fields,
               count(text) FILTER (name IN ('run_id', 'scope', 'snapshot_date', 'ingested_at')) = 4
               AND bool_and(CASE
                   WHEN type IS NULL OR text IS NULL OR name = 'seller_id' THEN true
                   WHEN type = 'VARCHAR' THEN kind = 'VARCHAR'
                   WHEN type = 'BIGINT' THEN regexp_full_match(text, '[+-]?[0-9]+')
                       AND try_cast(text AS BIGINT) IS NOT NULL
                   WHEN type = 'DATE' THEN text IS NOT DISTINCT FROM
                       strftime(try_strptime(text, '%Y-%m-%d'), '%Y-%m-%d')
                   ELSE text IS NOT DISTINCT FROM
                       strftime(try_strptime(text, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ')
                   END) AS fits
        FROM cells LEFT JOIN targets USING (name) GROUP BY row_id),
    judged AS (
        SELECT queued.*, coalesce(unknown_fields, []) AS unknown_fields, fits IS NOT TRUE AS is_bad
        FROM queued LEFT JOIN checks USING (row_id))"""


def append_dropping_unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the queued ASIN rows to a copy of the target table, dropping unknown fields."""
    return append_permissive(
        *_prepare_queue_and_target(Inputs(spark, data_dir), "asin_daily_history")
    )


APPEND_DROPPING_UNKNOWN_FIELDS_SQL = f"""
WITH {_build_queue_validation_sql("asin_daily_history")}
SELECT run_id, count(*) FILTER (NOT is_bad) AS inserted, count(*) FILTER (is_bad) AS failed,
       coalesce(list(row_index ORDER BY row_index) FILTER (is_bad), []) AS failed_indexes,
       list_sort(list_distinct(flatten(list(unknown_fields)))) AS dropped_fields
FROM judged GROUP BY run_id
"""


def append_strict_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the queued country rows to a copy of the target table, rejecting schema mismatches."""
    report = append_strict(
        *_prepare_queue_and_target(Inputs(spark, data_dir), "daily_agg_history")
    )
    return report.drop("first_errors")


APPEND_STRICT_WITH_REJECTS_SQL = f"""
WITH {_build_queue_validation_sql("daily_agg_history")}
SELECT run_id, count(*) FILTER (NOT refused) AS inserted, count(*) FILTER (refused) AS failed,
       coalesce(list(row_index ORDER BY row_index) FILTER (refused), []) AS failed_indexes,
       count(*) FILTER (refused AND (given ->> '$.country_code') = 'EU'
           AND (given ->> '$.marketplace_id') = '__ALL__') > 0 AS eu_all_failed,
       if(failed > 0, 'BQ_INSERT_FAILED', '200') AS status
FROM (SELECT *, is_bad OR len(unknown_fields) > 0 AS refused FROM judged) GROUP BY run_id
"""


def _prepare_queue_and_target(
    inputs: Inputs, table: str
) -> tuple[DataFrame, Warehouse, str]:
    warehouse = Warehouse.scratch(inputs.spark)
    warehouse.copy_in(table, inputs.read(table))
    return (
        inputs.read("insert_queue").filter(F.col("target_table") == table),
        warehouse,
        table,
    )
