"""Maintenance jobs that publish the history tables to the catalog and repair them."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketledger.plans.history_repair import repair_history
from marketledger.plans.item_maintenance import ADDED_ITEM_COLUMNS
from marketledger.plans.publishing import (
    summarize_dataset,
    load_histories,
    migrate_histories,
    publish_warehouse,
)
from marketledger.plans.validation import SalesHistory
from marketledger.plans.views import COUNTRY_VIEW, TOTAL_VIEW
from marketledger.plans.warehouse import Warehouse
from marketledger.session import apply_defaults, materialize
from marketledger.sources.catalog import Dataset
from marketledger.sources.inputs import Inputs

MIGRATED_AT = datetime(2026, 2, 26, tzinfo=UTC)

# Maps each view to the name of its equivalent query.
_VIEW_QUERIES = {
    COUNTRY_VIEW: "sales_latest_country_view",
    TOTAL_VIEW: "sales_latest_total_view",
}

_RUN_COLUMNS = "run_id, seller_id, scope, snapshot_date, ingested_at"


def publish_warehouse_job(
    spark: SparkSession, data_dir: str, migrated_at: datetime = MIGRATED_AT
) -> DataFrame:
    """Publish the history tables and summarize them before and after a schema migration.

    The first load covers rows ingested before four columns were added to the item table, and the
    second covers the rest. Both summaries are read through the catalog from a separate session.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    added_cols = StructType.fromDDL(ADDED_ITEM_COLUMNS).names
    legacy_items_df = inputs.read("order_items_history").drop(*added_cols)
    migrate_histories(warehouse, {"order_items_history": legacy_items_df.schema})
    publish_warehouse(warehouse, warehouse.dataset_name)
    reader_dataset = Dataset(spark.newSession(), warehouse.dataset_name)
    apply_defaults(reader_dataset.spark)

    def capture_summary(load_no: int) -> DataFrame:
        summary_df = summarize_dataset(reader_dataset).selectExpr(
            f"{load_no} AS load_no", "*"
        )
        return materialize(summary_df, reader=spark)

    load_histories(inputs, warehouse, before=migrated_at)
    before_df = capture_summary(1)
    migrate_histories(warehouse)
    load_histories(inputs, warehouse)
    return before_df.union(capture_summary(2)).replace(
        _VIEW_QUERIES, subset=["relation_name"]
    )


PUBLISH_WAREHOUSE_JOB_SQL = f"""
WITH loads(load_no, cutoff) AS (VALUES (1, '{MIGRATED_AT}'::TIMESTAMPTZ), (2, 'infinity')),
stored AS (
    SELECT 'daily_agg_history' AS relation_name, {_RUN_COLUMNS}, units_sold AS amount FROM daily_agg_history
    UNION ALL SELECT 'asin_daily_history', {_RUN_COLUMNS}, units_sold FROM asin_daily_history
    UNION ALL SELECT 'order_items_history', {_RUN_COLUMNS},
        if(ingested_at >= '{MIGRATED_AT}', quantity_ordered, NULL) FROM order_items_history
    UNION ALL SELECT 'stock_history', run_id, seller_id, inv_pool, snapshot_date, ingested_at,
        qty_available FROM stock_history),
shown AS (
    SELECT load_no, stored.* FROM stored JOIN loads ON ingested_at < cutoff
    UNION ALL
    SELECT load_no, if(country_code = 'EU', 'sales_latest_total_view', 'sales_latest_country_view'),
           {_RUN_COLUMNS}, units_sold
    FROM daily_agg_history JOIN loads ON ingested_at < cutoff
    WHERE (country_code = 'EU') = (marketplace_id = '__ALL__')
    QUALIFY row_number() OVER (
        PARTITION BY load_no, seller_id, scope, snapshot_date, country_code, marketplace_id
        ORDER BY ingested_at DESC, run_id DESC) = 1)
SELECT load_no, relation_name, seller_id, scope AS scope_or_pool, snapshot_date,
       count(*) AS row_count, count(DISTINCT run_id) AS run_count,
       first(run_id ORDER BY ingested_at DESC, run_id DESC) AS newest_run_id,
       sum(amount)::BIGINT AS quantity
FROM shown GROUP BY ALL
"""


def repair_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write repaired copies of the sales history and report each run's fixes and remaining gaps."""
    inputs = Inputs(spark, data_dir)
    history = SalesHistory.of_inputs(inputs)
    return repair_history(history, inputs.marketplaces, Warehouse.scratch(spark)).runs


REPAIR_HISTORY_JOB_SQL = f"""
WITH countries AS (
    SELECT {_RUN_COLUMNS}, sum(copies - 1) AS agg_surplus, list(country_code) AS codes,
           sum(orders_count) AS orders, sum(units_sold) AS units, bool_or(units_sold > 0) AS sold
    FROM (SELECT *, count(*) AS copies FROM daily_agg_history GROUP BY ALL) GROUP BY ALL),
products AS (
    SELECT {_RUN_COLUMNS}, sum(copies - 1) AS asin_surplus
    FROM (SELECT *, count(*) AS copies FROM asin_daily_history GROUP BY ALL) GROUP BY ALL),
items AS (
    SELECT {_RUN_COLUMNS}, sum(copies) AS item_rows,
           list_reduce(list(copies), lambda one, other: gcd(one, other)) AS writes
    FROM (SELECT *, count(*) AS copies FROM order_items_history GROUP BY ALL) GROUP BY {_RUN_COLUMNS}),
runs AS (
    SELECT *, [country FOR country IN coalesce(expected, [])
               IF NOT list_contains(coalesce(codes, []), country)] AS missing_countries,
           scope = 'EU' AND missing_countries = [] AND NOT list_contains(codes, 'EU') AS restored
    FROM countries FULL JOIN products USING ({_RUN_COLUMNS}) FULL JOIN items USING ({_RUN_COLUMNS})
    LEFT JOIN (SELECT scope, list(country ORDER BY country) AS expected
               FROM marketplaces GROUP BY scope) USING (scope))
SELECT {_RUN_COLUMNS}, coalesce(agg_surplus, 0)::BIGINT AS agg_rows_removed,
       coalesce(asin_surplus, 0)::BIGINT AS asin_rows_removed,
       coalesce(item_rows - item_rows // writes, 0)::BIGINT AS item_rows_removed, missing_countries,
       if(restored, orders, NULL)::BIGINT AS restored_orders,
       if(restored, units, NULL)::BIGINT AS restored_units,
       row_number() OVER (PARTITION BY seller_id, scope, snapshot_date
                          ORDER BY ingested_at DESC, run_id DESC) = 1
           AND (missing_countries <> [] OR (sold IS TRUE AND asin_surplus IS NULL)) AS needs_rerun
FROM runs
"""
