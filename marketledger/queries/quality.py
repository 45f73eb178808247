"""Data-quality checks on the stored sales history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marketledger.operators import quality
from marketledger.plans.validation import SalesHistory, validate_history
from marketledger.sources.inputs import Inputs

_SALES_TABLES = ["daily_agg_history", "asin_daily_history", "order_items_history"]

_DAY_COLUMNS = "seller_id, scope, snapshot_date"
_IS_LATEST = f"ingested_at = max(ingested_at) OVER (PARTITION BY {_DAY_COLUMNS})"
_IS_TOTAL = "(country_code = 'EU' AND marketplace_id = '__ALL__')"
_IS_COUNTRY = "(country_code <> 'EU' AND marketplace_id <> '__ALL__')"


def warehouse_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five duplicate-key and EU-total checks for every seller, scope and day."""
    return validate_history(SalesHistory.of_inputs(Inputs(spark, data_dir)))


WAREHOUSE_VALIDATION_JOB_SQL = f"""
WITH stored AS ({" UNION ".join(f"SELECT {_DAY_COLUMNS} FROM {table}" for table in _SALES_TABLES)}),
expected AS (
    SELECT *, unnest((SELECT list(DISTINCT snapshot_date) FROM stored)) AS snapshot_date
    FROM (SELECT DISTINCT seller_id, scope FROM stored)),
items AS (
    SELECT {_DAY_COLUMNS}, ingested_at AS items_latest_ingested_at, count(*) AS items_row_count,
           count(DISTINCT (amazon_order_id, asin, marketplace_id, country))
               FILTER (asin || marketplace_id || country IS NOT NULL) AS items_distinct_key_count
    FROM (FROM order_items_history QUALIFY {_IS_LATEST}) GROUP BY ALL),
asins AS (
    SELECT {_DAY_COLUMNS}, ingested_at AS asin_latest_ingested_at, count(*) AS asin_row_count,
           count(DISTINCT (country, marketplace_id, asin)) AS asin_distinct_key_count
    FROM (FROM asin_daily_history QUALIFY {_IS_LATEST}) GROUP BY ALL),
countries AS (
    SELECT {_DAY_COLUMNS}, count(*) FILTER (size > 1) AS duplicated, sum(size) FILTER {_IS_TOTAL} AS totals
    FROM (SELECT {_DAY_COLUMNS}, country_code, marketplace_id, count(*) AS size
          FROM (FROM daily_agg_history QUALIFY {_IS_LATEST}) GROUP BY ALL)
    GROUP BY ALL),
any_total AS (SELECT DISTINCT {_DAY_COLUMNS}, true AS has_total FROM daily_agg_history WHERE {_IS_TOTAL})
SELECT * EXCLUDE (duplicated, totals, has_total),
       coalesce(duplicated, 0) AS duplicate_group_count,
       coalesce(totals, 0)::BIGINT AS summary_rows,
       if(duplicate_group_count = 0, 'PASS', 'FAIL') AS duplicates_result,
       if(summary_rows = 1, 'PASS', 'FAIL') AS total_row_result,
       if(has_total, 'PASS', 'FAIL') AS total_view_result
FROM expected LEFT JOIN items USING ({_DAY_COLUMNS}) LEFT JOIN asins USING ({_DAY_COLUMNS})
LEFT JOIN countries USING ({_DAY_COLUMNS}) LEFT JOIN any_total USING ({_DAY_COLUMNS})
"""


def duplicate_item_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order item keys and the cause of each, such as a repeated write."""
    return quality.duplicate_item_keys(
        Inputs(spark, data_dir).read("order_items_history")
    )


DUPLICATE_ITEM_KEYS_SQL = f"""
SELECT {_DAY_COLUMNS}, amazon_order_id, asin, marketplace_id, country, count(*) AS row_count,
       count(DISTINCT run_id) AS run_count, count(DISTINCT raw_json_str) AS distinct_lines,
       CASE WHEN run_count > 1 THEN 'tied_runs'
            WHEN distinct_lines < row_count THEN 'repeated_write' ELSE 'separate_lines' END AS cause
FROM (FROM order_items_history QUALIFY {_IS_LATEST})
WHERE asin || marketplace_id || country IS NOT NULL
GROUP BY {_DAY_COLUMNS}, amazon_order_id, asin, marketplace_id, country HAVING row_count > 1
"""


def rerun_reproducibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each day's two latest versions contain the same rows in every sales table."""
    inputs = Inputs(spark, data_dir)
    comparisons = [
        quality.check_rerun_reproducibility(inputs.read(name)).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in _SALES_TABLES
    ]
    return reduce(DataFrame.unionByName, comparisons)


RERUN_REPRODUCIBILITY_SQL = " UNION ALL ".join(f"""(
WITH aged AS (
    SELECT *, dense_rank() OVER (PARTITION BY {_DAY_COLUMNS} ORDER BY ingested_at DESC, run_id DESC) AS age
    FROM {table}),
newer AS (SELECT * EXCLUDE (run_id, ingested_at, age) FROM aged WHERE age = 1),
older AS (SELECT * EXCLUDE (run_id, ingested_at, age) FROM aged WHERE age = 2),
compared AS (
    SELECT {_DAY_COLUMNS}, max(run_id) FILTER (age = 1) AS newer_run_id,
           max(run_id) FILTER (age = 2) AS older_run_id
    FROM aged GROUP BY ALL HAVING max(age) > 1)
SELECT '{table}' AS table_name, compared.*, coalesce(gained, 0) AS only_in_newer,
       coalesce(lost, 0) AS only_in_older, gained IS NULL AND lost IS NULL AS reproducible
FROM compared
LEFT JOIN (SELECT {_DAY_COLUMNS}, count(*) AS gained FROM (FROM newer EXCEPT ALL FROM older) GROUP BY ALL)
    USING ({_DAY_COLUMNS})
LEFT JOIN (SELECT {_DAY_COLUMNS}, count(*) AS lost FROM (FROM older EXCEPT ALL FROM newer) GROUP BY ALL)
    USING ({_DAY_COLUMNS}))""" for table in _SALES_TABLES)


def eu_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's current EU total against the sum of its current country rows."""
    return quality.reconcile_eu_total(Inputs(spark, data_dir).read("daily_agg_history"))


EU_TOTAL_RECONCILIATION_SQL = f"""
WITH chosen AS (
    SELECT *, run_id <> first(run_id) OVER (
        PARTITION BY {_DAY_COLUMNS} ORDER BY ingested_at DESC, run_id DESC) AS stale
    FROM daily_agg_history WHERE scope = 'EU'
    QUALIFY row_number() OVER (
        PARTITION BY {_DAY_COLUMNS}, country_code, marketplace_id
        ORDER BY ingested_at DESC, run_id DESC) = 1)
SELECT seller_id, snapshot_date,
       max(orders_count) FILTER {_IS_TOTAL} AS total_orders,
       max(units_sold) FILTER {_IS_TOTAL} AS total_units,
       sum(if({_IS_COUNTRY}, orders_count, 0))::BIGINT AS country_orders,
       sum(if({_IS_COUNTRY}, units_sold, 0))::BIGINT AS country_units,
       count(*) FILTER (stale AND ({_IS_TOTAL} OR {_IS_COUNTRY})) AS stale_rows,
       CASE WHEN total_orders IS NULL THEN 'NO_TOTAL'
            WHEN total_orders = country_orders AND total_units = country_units THEN 'PASS'
            ELSE 'FAIL' END AS result
FROM chosen GROUP BY seller_id, snapshot_date
"""


def asin_units_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's country units against its ASIN units to detect partial writes."""
    inputs = Inputs(spark, data_dir)
    return quality.reconcile_asin_units(
        inputs.read("daily_agg_history"), inputs.read("asin_daily_history")
    )


ASIN_UNITS_RECONCILIATION_SQL = f"""
SELECT run_id, country, country_units, asin_units,
       CASE WHEN country_units IS NULL THEN 'NO_COUNTRY_ROW'
            WHEN asin_units IS NULL AND country_units > 0 THEN 'NO_ASIN_ROWS'
            WHEN asin_units > country_units THEN 'ASIN_EXCEEDS'
            WHEN asin_units < country_units THEN 'ASIN_SHORT' ELSE 'MATCH' END AS result
FROM (SELECT DISTINCT run_id, country_code AS country, units_sold AS country_units
      FROM daily_agg_history WHERE {_IS_COUNTRY})
FULL JOIN (SELECT run_id, country, sum(units_sold)::BIGINT AS asin_units
           FROM (SELECT DISTINCT * FROM asin_daily_history) GROUP BY ALL) USING (run_id, country)
"""
