"""Inventory reports built from the stock snapshot history and sales data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketledger.operators import stock, stock_planning
from marketledger.operators.history import current_asin_sales, last_day
from marketledger.queries.shared_sql import CURRENT_ASIN_SALES, STOCK_SNAPSHOTS, SCOPES
from marketledger.sources.inputs import Inputs

# Daily stock, daily sales per inventory pool, and current stock with trailing 28-day sales.
_STOCK_AND_SALES = f"""{STOCK_SNAPSHOTS}, {CURRENT_ASIN_SALES}, {SCOPES},
pool_sales AS (
    SELECT seller_id, inv_pool, asin, snapshot_date, sum(units_sold)::BIGINT AS units_sold
    FROM asin_sales JOIN scopes USING (scope) GROUP BY ALL),
current_stock AS (
    SELECT seller_id, inv_pool, asin, snapshot_date, count(*) AS entries,
           sum(qty_available)::BIGINT AS qty_available, sum(qty_inbound)::BIGINT AS qty_inbound,
           coalesce(sum(qty_reserved_effective), 0)::BIGINT AS qty_reserved_effective,
           sum(qty_available + qty_inbound + coalesce(qty_reserved_effective, 0))::BIGINT
               AS qty_position
    FROM (FROM stock_history QUALIFY rank() OVER (PARTITION BY seller_id, inv_pool
          ORDER BY snapshot_date DESC, ingested_at DESC, run_id DESC) = 1)
    WHERE asin <> '' GROUP BY ALL),
planned AS (
    SELECT *, (
        SELECT coalesce(sum(units_sold), 0)::BIGINT FROM pool_sales AS sold
        WHERE (sold.seller_id, sold.inv_pool, sold.asin)
                = (held.seller_id, held.inv_pool, held.asin)
            AND sold.snapshot_date BETWEEN held.snapshot_date - 28 AND held.snapshot_date - 1
        ) AS units_28d
    FROM current_stock AS held WHERE inv_pool <> 'US_AWD')"""


def current_stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current stock and snapshot age per seller, inventory pool and product."""
    history_df = Inputs(spark, data_dir).read("stock_history")
    return stock.current_stock(history_df).select(
        *stock.STOCK_KEY,
        "snapshot_date",
        F.datediff(last_day(history_df), "snapshot_date").alias("age_days"),
        *[
            "entries",
            "qty_available",
            "qty_inbound",
            "qty_reserved_effective",
            "qty_position",
        ],
    )


CURRENT_STOCK_POSITION_SQL = f"""
WITH {_STOCK_AND_SALES}
SELECT seller_id, inv_pool, asin, snapshot_date,
       ((SELECT max(snapshot_date) FROM stock_history) - snapshot_date)::INTEGER AS age_days,
       entries, qty_available, qty_inbound, qty_reserved_effective, qty_position
FROM current_stock
"""


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stockout periods per product and pool, with their duration and restock date."""
    return stock.find_stockout_periods(
        stock.aggregate_daily_stock(Inputs(spark, data_dir).read("stock_history"))
    )


STOCKOUT_SPELLS_SQL = f"""
WITH {STOCK_SNAPSHOTS}
SELECT seller_id, inv_pool, asin, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
       count(*) AS days_observed, restocked_on, bool_or(qty_inbound > 0) AS had_inbound
FROM (SELECT *, min(snapshot_date) FILTER (qty_available > 0) OVER (
          PARTITION BY seller_id, inv_pool, asin ORDER BY snapshot_date DESC) AS restocked_on
      FROM observations)
WHERE qty_available <= 0 GROUP BY ALL
"""


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate days of cover per product and flag stock with no recent sales."""
    return stock_planning.days_of_cover(
        *_read_stock_and_recent_sales(Inputs(spark, data_dir))
    )


DAYS_OF_COVER_SQL = f"""
WITH {_STOCK_AND_SALES}
SELECT seller_id, inv_pool, asin, snapshot_date, qty_available, units_28d,
       if(units_28d > 0, qty_available * 28 / units_28d, NULL) AS cover_days,
       CASE WHEN qty_available <= 0 THEN 'out_of_stock' WHEN cover_days IS NULL THEN 'no_sales'
            WHEN cover_days < 14 THEN 'low' ELSE 'covered' END AS stock_state
FROM planned
"""


def replenishment_proposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose replenishment per pool to cover four weeks of sales, using bulk stock first."""
    return stock_planning.compute_replenishment(
        *_read_stock_and_recent_sales(Inputs(spark, data_dir))
    )


REPLENISHMENT_PROPOSAL_SQL = f"""
WITH {_STOCK_AND_SALES},
bulk AS (
    SELECT seller_id, 'US' AS inv_pool, asin, qty_available AS in_bulk
    FROM current_stock WHERE current_stock.inv_pool = 'US_AWD')
SELECT seller_id, inv_pool, asin, qty_position, units_28d, units_28d - qty_position AS shortfall,
       greatest(0, least(shortfall, coalesce(in_bulk, 0))) AS awd_transfer,
       shortfall - awd_transfer AS to_purchase
FROM planned LEFT JOIN bulk USING (seller_id, inv_pool, asin) WHERE shortfall > 0
"""


def stock_flow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stock changes with units sold between snapshots to infer receipts and losses."""
    return stock_planning.compute_stock_flows(
        _build_stock_timeline(Inputs(spark, data_dir))
    )


STOCK_FLOW_RECONCILIATION_SQL = f"""
WITH {_STOCK_AND_SALES},
steps AS (
    SELECT seller_id, inv_pool, asin, snapshot_date,
           lag(snapshot_date) OVER series AS previous_date,
           qty_available - lag(qty_available) OVER series AS stock_change
    FROM observations WHERE inv_pool <> 'US_AWD'
    WINDOW series AS (PARTITION BY seller_id, inv_pool, asin ORDER BY snapshot_date)
    QUALIFY previous_date IS NOT NULL),
with_sales AS (
    SELECT steps.*, coalesce(sum(units_sold) FILTER (
        sold.snapshot_date BETWEEN previous_date AND steps.snapshot_date - 1), 0)::BIGINT
        AS units_sold
    FROM steps LEFT JOIN pool_sales AS sold USING (seller_id, inv_pool, asin) GROUP BY ALL)
SELECT *, stock_change + units_sold AS net_receipts FROM with_sales
"""


def sales_with_stock_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join daily product sales to the last known stock in their inventory pool."""
    return stock_planning.get_sales_with_last_stock(
        _build_stock_timeline(Inputs(spark, data_dir))
    )


SALES_WITH_STOCK_ASOF_SQL = f"""
WITH {_STOCK_AND_SALES}
SELECT pool_sales.*, stock_date, qty_available, qty_inbound
FROM pool_sales ASOF LEFT JOIN (SELECT *, snapshot_date AS stock_date FROM observations)
    USING (seller_id, inv_pool, asin, snapshot_date)
"""


def lost_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unit sales lost to stockouts for each product."""
    return stock_planning.estimate_lost_sales(
        _build_stock_timeline(Inputs(spark, data_dir))
    )


LOST_SALES_ESTIMATE_SQL = f"""
WITH {_STOCK_AND_SALES},
observed_days AS (
    SELECT seller_id, inv_pool, asin, qty_available > 0 AS stocked, coalesce(units_sold, 0) AS units
    FROM observations LEFT JOIN pool_sales USING (seller_id, inv_pool, asin, snapshot_date)
    WHERE inv_pool <> 'US_AWD')
SELECT seller_id, inv_pool, asin, count(*) FILTER (stocked) AS days_in_stock,
       count(*) FILTER (NOT stocked) AS days_out, avg(units) FILTER (stocked) AS daily_rate,
       (sum(units) FILTER (NOT stocked))::BIGINT AS units_while_out,
       greatest(0, sum(units) FILTER (stocked) * days_out // nullif(days_in_stock, 0)
           - units_while_out)::BIGINT AS lost_units
FROM observed_days GROUP BY seller_id, inv_pool, asin HAVING days_in_stock > 0 AND days_out > 0
"""


def inventory_turnover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly days in stock, average and closing stock, turnover and sell-through."""
    return stock_planning.compute_weekly_turnover(
        _build_stock_timeline(Inputs(spark, data_dir))
    )


INVENTORY_TURNOVER_JOB_SQL = f"""
WITH {_STOCK_AND_SALES},
weeks AS (
    SELECT seller_id, inv_pool, asin, date_trunc('week', snapshot_date)::DATE AS week_start,
           count(qty_available) AS days_observed,
           count(*) FILTER (qty_available > 0) AS days_in_stock,
           avg(qty_available) AS average_stock,
           arg_max(qty_available, snapshot_date) AS closing_stock,
           coalesce(sum(units_sold), 0)::BIGINT AS units_sold
    FROM observations FULL JOIN pool_sales USING (seller_id, inv_pool, asin, snapshot_date)
    WHERE inv_pool <> 'US_AWD' AND asin <> '' GROUP BY ALL)
SELECT *, if(average_stock > 0, units_sold / average_stock, NULL) AS turnover,
       if(units_sold + closing_stock > 0, units_sold / (units_sold + closing_stock), NULL)
           AS sell_through
FROM weeks
"""


def stock_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of on-hand stock in each pool, assuming FIFO consumption."""
    return stock.compute_remaining_fifo_lots(
        stock.aggregate_daily_stock(Inputs(spark, data_dir).read("stock_history"))
    )


# The sum of all stock decreases in a series is deducted from its lots, oldest first (FIFO).
STOCK_AGE_PROFILE_SQL = f"""
WITH {STOCK_SNAPSHOTS},
steps AS (
    SELECT *, row_number() OVER days = 1 AS opening_stock,
           greatest(qty_available, 0) - lag(greatest(qty_available, 0), 1, 0) OVER days AS step
    FROM observations
    WINDOW days AS (PARTITION BY seller_id, inv_pool, asin ORDER BY snapshot_date))
SELECT seller_id, inv_pool, asin, snapshot_date AS received_on,
       max(snapshot_date) OVER series AS as_of, step AS units_received,
       least(step, sum(greatest(step, 0)) OVER (series ORDER BY snapshot_date)
                   + sum(least(step, 0)) OVER series)::BIGINT AS units_left,
       (max(snapshot_date) OVER series - snapshot_date)::INTEGER AS age_days, opening_stock
FROM steps WINDOW series AS (PARTITION BY seller_id, inv_pool, asin)
QUALIFY units_left > 0
"""


def _read_stock_and_recent_sales(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    history_df = inputs.read("stock_history")
    sales_df = inputs.read("asin_daily_history")
    recent_sales_df = stock_planning.get_recent_pool_sales(
        sales_df, history_df, inputs.marketplaces
    )
    return stock.current_stock(history_df), recent_sales_df


def _build_stock_timeline(inputs: Inputs) -> DataFrame:
    sales_df = current_asin_sales(inputs.read("asin_daily_history"))
    pool_sales_df = stock_planning.pool_sales(sales_df, inputs.marketplaces)
    return stock_planning.build_stock_timeline(
        inputs.read("stock_history"), pool_sales_df
    )
