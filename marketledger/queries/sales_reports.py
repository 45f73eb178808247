"""Reports and estimates over current sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketledger.operators import demand, sales_reports, sketches
from marketledger.operators.history import (
    current_asin_sales,
    get_current_country_sales,
    first_day,
    last_day,
)
from marketledger.plans.active_products import refresh_active_products
from marketledger.plans.warehouse import Warehouse
from marketledger.queries.shared_sql import CURRENT_ASIN_SALES, CURRENT_COUNTRY_SALES
from marketledger.sources.inputs import Inputs

_DAILY_UNITS = f"""{CURRENT_ASIN_SALES},
daily AS (
    SELECT seller_id, scope, asin, snapshot_date, sum(units_sold)::BIGINT AS units
    FROM asin_sales GROUP BY ALL)"""


def sales_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly orders and units by country, scope and overall, with week-over-week growth."""
    return sales_reports.build_weekly_rollup(_read_country_sales(spark, data_dir))


SALES_WEEKLY_ROLLUP_SQL = f"""
WITH {CURRENT_COUNTRY_SALES},
weeks AS (
    SELECT week_start, coalesce(scope, '__ALL__') AS scope,
           coalesce(country_code, '__ALL__') AS country,
           sum(orders_count)::BIGINT AS orders_count, sum(units_sold)::BIGINT AS units_sold,
           count(DISTINCT seller_id) FILTER (orders_count > 0) AS active_sellers
    FROM (SELECT *, date_trunc('week', snapshot_date)::DATE AS week_start FROM country_sales)
    GROUP BY week_start, ROLLUP (scope, country_code))
SELECT *, (units_sold - previous_units) / nullif(previous_units, 0) AS units_growth
FROM weeks LEFT JOIN (
    SELECT week_start + 7 AS week_start, scope, country, units_sold AS previous_units FROM weeks)
    USING (week_start, scope, country)
"""


def sales_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each seller's daily units, which may indicate a partial load or a spike."""
    return sales_reports.detect_anomalous_days(_read_country_sales(spark, data_dir))


SALES_ANOMALY_DAYS_SQL = f"""
WITH {CURRENT_COUNTRY_SALES},
daily AS (
    SELECT seller_id, scope, snapshot_date, sum(units_sold)::BIGINT AS units_sold
    FROM country_sales GROUP BY ALL),
levels AS (
    SELECT seller_id, scope, median(units_sold::DOUBLE) AS median_units
    FROM daily GROUP BY ALL HAVING count(*) >= 14),
spreads AS (
    SELECT seller_id, scope, median_units, median(abs(units_sold - median_units)) AS mad
    FROM daily JOIN levels USING (seller_id, scope) GROUP BY ALL)
SELECT *, (units_sold - median_units) / (1.4826 * greatest(mad, 1)) AS score
FROM daily JOIN spreads USING (seller_id, scope) WHERE abs(score) > 3.5
"""


def top_asins_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling ASINs per country and week, with their share of units sold."""
    return sales_reports.rank_top_asins(_read_asin_sales(spark, data_dir))


TOP_ASINS_BY_COUNTRY_SQL = f"""
WITH {CURRENT_ASIN_SALES},
products AS (
    SELECT date_trunc('week', snapshot_date)::DATE AS week_start, scope, country, asin,
           sum(units_sold)::BIGINT AS units, sum(orders_count)::BIGINT AS orders,
           count(DISTINCT seller_id) FILTER (units_sold > 0) AS sellers
    FROM asin_sales GROUP BY ALL HAVING units > 0)
SELECT week_start, scope, country,
       (row_number() OVER (chart ORDER BY units DESC, asin))::INTEGER AS sales_rank, asin,
       units AS units_sold, orders AS orders_count, sellers,
       units / sum(units) OVER chart AS units_share
FROM products WINDOW chart AS (PARTITION BY week_start, scope, country) QUALIFY sales_rank <= 10
"""


def asin_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to each scope's ASINs by cumulative units to set stocking priorities."""
    return sales_reports.assign_abc_classes(_read_asin_sales(spark, data_dir))


ASIN_ABC_CLASSES_SQL = f"""
WITH {CURRENT_ASIN_SALES},
products AS (
    SELECT scope, asin, sum(units_sold)::BIGINT AS units
    FROM asin_sales GROUP BY ALL HAVING units > 0),
ranked AS (
    SELECT *, row_number() OVER best AS sales_rank, sum(units) OVER best AS so_far,
           sum(units) OVER (PARTITION BY scope) AS overall
    FROM products WINDOW best AS (PARTITION BY scope ORDER BY units DESC, asin))
SELECT scope, asin, units AS units_sold, sales_rank, so_far / overall AS cumulative_share,
       CASE WHEN (so_far - units) * 100 < 80 * overall THEN 'A'
            WHEN (so_far - units) * 100 < 95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""


def rolling_sales_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 7-day and 28-day unit sales per seller, ASIN and day."""
    history = Inputs(spark, data_dir).read("asin_daily_history")
    return demand.compute_sales_velocity(
        demand.aggregate_daily_units(current_asin_sales(history)), last_day(history)
    )


ROLLING_SALES_VELOCITY_SQL = f"""
WITH {_DAILY_UNITS},
calendar AS (
    SELECT seller_id, scope, asin, unnest(generate_series(
        began, (SELECT max(snapshot_date) FROM daily), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM (SELECT seller_id, scope, asin, min(snapshot_date) AS began FROM daily GROUP BY ALL))
SELECT seller_id, scope, asin, snapshot_date, coalesce(units, 0) AS units_sold,
       (sum(coalesce(units, 0)) OVER (series ROWS 6 PRECEDING))::BIGINT AS units_7d,
       (sum(coalesce(units, 0)) OVER (series ROWS 27 PRECEDING))::BIGINT AS units_28d,
       (snapshot_date - max(snapshot_date) FILTER (units > 0) OVER series)::INTEGER
           AS days_since_sale
FROM calendar LEFT JOIN daily USING (seller_id, scope, asin, snapshot_date)
WINDOW series AS (PARTITION BY seller_id, scope, asin ORDER BY snapshot_date)
"""


def smoothed_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily demand per seller and ASIN using Croston's method for intermittent demand."""
    history = Inputs(spark, data_dir).read("asin_daily_history")
    daily_units = demand.aggregate_daily_units(current_asin_sales(history))
    return demand.smoothed_demand(daily_units, first_day(history))


# Closed-form exponential smoothing: the sale at lag k has weight 0.2 * 0.8^k (0.8^k if earliest).
SMOOTHED_DEMAND_SQL = f"""
WITH {_DAILY_UNITS},
weighted AS (
    SELECT *, snapshot_date - coalesce(
               lag(snapshot_date) OVER series, (SELECT min(snapshot_date) - 1 FROM daily)) AS gap,
           if(row_number() OVER series = 1, 1, 0.2) * pow(0.8,
               count(*) OVER (PARTITION BY seller_id, scope, asin) - row_number() OVER series)
               AS weight
    FROM daily WHERE units > 0
    WINDOW series AS (PARTITION BY seller_id, scope, asin ORDER BY snapshot_date))
SELECT seller_id, scope, asin, count(*) AS sale_days, sum(weight * units) AS demand_size,
       sum(weight * gap) AS demand_interval, demand_size / demand_interval AS daily_demand
FROM weighted GROUP BY seller_id, scope, asin
"""


def approx_active_asins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ASINs sold per country, by day and trailing week, from stored sketches."""
    return refresh_active_products(Inputs(spark, data_dir), Warehouse.scratch(spark))


def approx_order_change_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delay quantiles from order creation to update arrival to size the rerun window."""
    return sketches.estimate_change_delay_quantiles(
        Inputs(spark, data_dir).read("order_feed")
    )


def approx_heavy_asins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter ASINs that appear on roughly 0.5% or more of all order lines."""
    return sketches.find_heavy_hitter_asins(Inputs(spark, data_dir).read("order_lines"))


def _read_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_country_sales(Inputs(spark, data_dir).read("daily_agg_history"))


def _read_asin_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_asin_sales(Inputs(spark, data_dir).read("asin_daily_history"))
