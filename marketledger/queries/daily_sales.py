"""Daily sales queries over landed API responses: the four output tables, metrics and run status."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketledger.operators import sales_tables
from marketledger.operators.paging import exceeds_caps
from marketledger.operators.run_status import (
    SUMMARY_COUNT_COLUMNS,
    run_totals,
    with_asin_row_count,
)
from marketledger.operators.sales_runs import SalesRuns
from marketledger.plans.corrections import COUNTRY_SALES_LEDGER
from marketledger.plans.daily_sales import (
    run_daily_sales,
    store_sales_runs,
    get_write_report,
)
from marketledger.plans.item_maintenance import ADDED_ITEM_COLUMNS
from marketledger.plans.late_runs import complete_late_runs
from marketledger.plans.sales_store import SalesStore
from marketledger.plans.validation import HISTORY_TO_LIVE_TABLE, ingest_and_validate
from marketledger.plans.warehouse import Warehouse
from marketledger.queries.shared_sql import (
    LANDED_COUNTRY_SALES,
    LANDED_SALES,
    with_response_filter,
)
from marketledger.session import run_concurrently
from marketledger.sources.inputs import Inputs
from marketledger.sources.schemas import DAY_KEY
from marketledger.sources.tables import mark_required

# Cumulative filters selecting the responses available after each of three simulated deliveries.
_IN_FIRST_HOUR = "landed_at < started_at + INTERVAL 1 HOUR"
_DELIVERY_FILTERS = {
    1: f"page_no = 1 AND {_IN_FIRST_HOUR}",
    2: _IN_FIRST_HOUR,
    3: "true",
}

_RUN_METADATA_COLUMNS = [*DAY_KEY, "ingested_at", "filter_mode"]


def sales_asin_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, net units and canceled orders by run, marketplace and ASIN."""
    inputs = Inputs(spark, data_dir)
    return sales_tables.sales_asin_daily(
        SalesRuns.read(inputs), inputs.marketplaces
    ).select(
        *["run_id", "marketplace_id", "asin", *DAY_KEY, "country"],
        *["orders_count", "units_sold", "canceled_orders"],
    )


SALES_ASIN_DAILY_SQL = f"""
WITH {LANDED_SALES}
SELECT run_id, marketplace_id, asin, seller_id, sales_runs.scope, snapshot_date, country,
       count(DISTINCT seq) FILTER (is_valid) AS orders_count,
       sum(if(is_valid, units, 0))::BIGINT AS units_sold,
       count(DISTINCT seq) FILTER (canceled) AS canceled_orders
FROM occurrences JOIN lines USING (run_id, amazon_order_id) JOIN sales_runs USING (run_id)
WHERE asin <> '' GROUP BY ALL
"""


def orders_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listed order with its country, units sold and raw JSON record."""
    inputs = Inputs(spark, data_dir)
    return sales_tables.orders_raw(SalesRuns.read(inputs), inputs.marketplaces).drop(
        *_RUN_METADATA_COLUMNS
    )


ORDERS_RAW_SQL = f"""
WITH {LANDED_SALES}
SELECT run_id, page_no, order_pos, amazon_order_id, marketplace_id, country, order_status,
       units_sold, record::VARCHAR AS raw_json_str
FROM occurrences
"""


def order_items_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all line items of every listed order, whether or not they count as sales."""
    inputs = Inputs(spark, data_dir)
    items = sales_tables.order_items_raw(SalesRuns.read(inputs), inputs.marketplaces)
    return items.drop(*_RUN_METADATA_COLUMNS)


ORDER_ITEMS_RAW_SQL = f"""
WITH {LANDED_SALES}
SELECT run_id, page_no, order_pos, item_page_no, item_pos, amazon_order_id, asin, seller_sku,
       quantity_ordered, order_status AS item_status, country, marketplace_id,
       item::VARCHAR AS raw_json_str
FROM occurrences JOIN lines USING (run_id, amazon_order_id)
"""


def orders_daily_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and excluded orders by run and country, including the EU total."""
    inputs = Inputs(spark, data_dir)
    daily_agg = sales_tables.orders_daily_agg(
        SalesRuns.read(inputs), inputs.marketplaces
    )
    return daily_agg.drop(*_RUN_METADATA_COLUMNS)


ORDERS_DAILY_AGG_SQL = f"WITH {LANDED_COUNTRY_SALES} SELECT * FROM run_countries"


def sales_scope_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's scope-wide sales and excluded orders, even if no total row is stored."""
    return run_totals(SalesRuns.read(Inputs(spark, data_dir))).select(
        *["run_id", *DAY_KEY, "orders_count", "units_sold"],
        *["excluded_canceled_orders", "excluded_non_amazon_orders"],
    )


SALES_SCOPE_TOTALS_SQL = f"""
WITH {LANDED_SALES}
SELECT run_id, seller_id, scope, snapshot_date, orders_count, units_sold,
       excluded_canceled_orders, excluded_non_amazon_orders
FROM run_totals
"""


def daily_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's raw, canceled, parsed and sold orders, units sold and output rows."""
    sales = SalesRuns.read(Inputs(spark, data_dir)).checkpointed(keep_raw_json=False)
    return with_asin_row_count(run_totals(sales), sales).select(
        *["run_id", "orders_raw_total", "orders_canceled_total", "parsed_orders_len"],
        *[*SUMMARY_COUNT_COLUMNS, "asin_stats_count"],
    )


DAILY_RUN_SUMMARY_SQL = f"""
WITH {LANDED_SALES}
SELECT run_id,
       (SELECT count(*) FROM elements WHERE run_id = totals.run_id) AS orders_raw_total,
       (SELECT count(*) FROM elements WHERE run_id = totals.run_id AND canceled)
           AS orders_canceled_total,
       parsed_orders_len, orders_count, units_sold, items_rows_count,
       (SELECT count(DISTINCT (marketplace_id, asin))
        FROM occurrences JOIN lines USING (run_id, amazon_order_id)
        WHERE occurrences.run_id = totals.run_id AND asin <> '') AS asin_stats_count
FROM run_totals AS totals
"""


def daily_run_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's JSON reply: outcome, metrics, time window, breakdown and write results."""
    replies = run_daily_sales(
        Inputs(spark, data_dir), Warehouse.scratch(spark), replies=True
    )
    return replies.select(
        "run_id", *DAY_KEY, "dry", "debug_items", "compact_reply", "reply"
    )


def daily_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily sales job for all sellers, scopes and days, and return each run's status."""
    report = run_daily_sales(Inputs(spark, data_dir), Warehouse.scratch(spark))
    return report.select(
        "run_id", *DAY_KEY, "ok", "stage", *SUMMARY_COUNT_COLUMNS, "error"
    )


# Reference SQL for the job report. Omits ``error``, whose wording is not part of the contract.
DAILY_SALES_STATUS_SQL = f"""
WITH {LANDED_SALES}
SELECT run_id, seller_id, scope, snapshot_date, stage = 'complete' AS ok, stage,
       if(stage IN ('order_items', 'complete'),
          COLUMNS(['orders_count', 'units_sold', 'items_rows_count']), NULL)
FROM run_stages
"""


def complete_late_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales runs incrementally as responses arrive, and report each delivery's effect per run.

    Responses arrive in three deliveries: first pages that landed in a run's first hour, the rest of
    that hour's responses, and then all remaining responses.
    """
    warehouse, reports = Warehouse.scratch(spark), []
    for delivery_no, delivery_inputs in _iter_deliveries(Inputs(spark, data_dir)):
        report = complete_late_runs(delivery_inputs, warehouse)
        reports.append(
            report.selectExpr(f"{delivery_no} AS delivery_no", "* EXCEPT (reply)")
        )
    SalesStore(warehouse).tidy()
    return reduce(DataFrame.union, reports)


def _iter_deliveries(inputs: Inputs) -> Iterator[tuple[int, Inputs]]:
    """Yield each delivery number with the inputs available as of that delivery."""
    run_start_times = inputs.read("sync_runs").select("run_id", "started_at")
    responses = inputs.read("api_responses").join(run_start_times, "run_id", "left")
    for delivery_no, condition in _DELIVERY_FILTERS.items():
        yield delivery_no, inputs.replacing(api_responses=responses.filter(condition))


_STORED_RUNS = f"""
WITH {LANDED_COUNTRY_SALES},
item_rows AS (FROM occurrences JOIN lines USING (run_id, amazon_order_id)),
built AS (
    SELECT run_id, 1 AS part, (seq, units_sold)::VARCHAR AS content FROM occurrences
    UNION ALL SELECT run_id, 2, (seq, item_page_no, item_pos)::VARCHAR FROM item_rows
    UNION ALL SELECT run_id, 3, run_countries::VARCHAR FROM run_countries
    UNION ALL SELECT DISTINCT run_id, 4, (marketplace_id, asin)::VARCHAR FROM item_rows
        WHERE asin <> '')
SELECT run_stages.run_id, stage, list(content ORDER BY part, content) AS contents,
       count(*) FILTER (part = 1) AS order_rows, count(*) FILTER (part = 2) AS item_rows,
       count(*) FILTER (part = 3) AS agg_rows, count(*) FILTER (part = 4) AS asin_rows,
       count(part) > 0 AS is_held, if(is_held, any_value(orders_count), 0) AS orders_count,
       if(is_held, any_value(units_sold), 0) AS units_sold
FROM run_stages LEFT JOIN built ON built.run_id = run_stages.run_id AND stage = 'complete'
WHERE NOT dry GROUP BY run_stages.run_id, stage
"""

_STORED_AFTER_DELIVERIES = " UNION ALL ".join(
    f"SELECT {delivery_no} AS delivery_no, * FROM ({with_response_filter(condition, _STORED_RUNS)})"
    for delivery_no, condition in _DELIVERY_FILTERS.items()
)

COMPLETE_LATE_RUNS_JOB_SQL = f"""
SELECT delivery_no, run_id, stage,
       CASE WHEN is_held <> lag(is_held, 1, false) OVER earlier
                THEN if(is_held, 'added', 'withdrawn')
            WHEN is_held AND contents <> lag(contents) OVER earlier THEN 'replaced'
            ELSE 'unchanged' END AS action,
       order_rows, item_rows, agg_rows, asin_rows, orders_count, units_sold
FROM ({_STORED_AFTER_DELIVERIES})
WINDOW earlier AS (PARTITION BY run_id ORDER BY delivery_no)
"""


def sales_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the country sales ledger as responses arrive, and return each delivery's postings.

    Uses the same deliveries as :func:`complete_late_runs_job`. A row is posted whenever the current
    orders or units for a country and day change, with the new source run and the deltas.
    """
    warehouse, postings = Warehouse.scratch(spark), []
    for delivery_no, delivery_inputs in _iter_deliveries(Inputs(spark, data_dir)):
        run_daily_sales(delivery_inputs, warehouse)
        ledger_entries = COUNTRY_SALES_LEDGER.post(warehouse).drop(
            "posting_no", "posted_at"
        )
        postings.append(ledger_entries.selectExpr(f"{delivery_no} AS delivery_no", "*"))
    return reduce(DataFrame.union, postings)


_MARKETPLACE_DAY_KEY = "seller_id, scope, snapshot_date, country, marketplace_id"

_CURRENT_COUNTRIES = f"""
WITH {LANDED_COUNTRY_SALES}
SELECT seller_id, scope, snapshot_date, country_code AS country, marketplace_id, run_id,
       run_countries.orders_count, run_countries.units_sold
FROM run_countries JOIN run_stages USING (run_id)
WHERE stage = 'complete' AND NOT dry AND country_code <> 'EU' AND marketplace_id <> '__ALL__'
QUALIFY row_number() OVER (PARTITION BY {_MARKETPLACE_DAY_KEY} ORDER BY started_at DESC, run_id DESC) = 1
"""

_CURRENT_AFTER_DELIVERIES = " UNION ALL ".join(
    f"SELECT {delivery_no} AS delivery_no, * FROM ({with_response_filter(condition, _CURRENT_COUNTRIES)})"
    for delivery_no, condition in _DELIVERY_FILTERS.items()
)

SALES_CORRECTIONS_JOB_SQL = f"""
WITH later AS MATERIALIZED ({_CURRENT_AFTER_DELIVERIES}),
earlier AS (SELECT * REPLACE (delivery_no + 1 AS delivery_no) FROM later)
SELECT delivery_no, {_MARKETPLACE_DAY_KEY}, later.run_id,
       coalesce(later.orders_count, 0) AS orders_count, coalesce(later.units_sold, 0) AS units_sold,
       coalesce(later.orders_count, 0) - coalesce(earlier.orders_count, 0) AS orders_count_delta,
       coalesce(later.units_sold, 0) - coalesce(earlier.units_sold, 0) AS units_sold_delta
FROM later FULL JOIN earlier USING (delivery_no, {_MARKETPLACE_DAY_KEY})
WHERE delivery_no <= {max(_DELIVERY_FILTERS)} AND (orders_count_delta <> 0 OR units_sold_delta <> 0)
"""


def capped_daily_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write sales runs untruncated; report each run's row counts and whether it exceeds its caps."""
    inputs = Inputs(spark, data_dir)
    sales = SalesRuns.read(inputs).checkpointed()
    store = SalesStore(warehouse or Warehouse.scratch(spark)).pinned()
    store_sales_runs(sales, inputs.marketplaces, store)
    store.tidy()
    return with_asin_row_count(run_totals(sales), sales).select(
        "run_id",
        *DAY_KEY,
        F.col("parsed_orders_len").alias("orders_rows_count"),
        *["items_rows_count", "asin_stats_count", "orders_count", "units_sold"],
        exceeds_caps().alias("exceeds_caps"),
    )


_ASIN_ROW_COUNT = """(
    SELECT count(DISTINCT (marketplace_id, asin))
    FROM occurrences JOIN lines USING (run_id, amazon_order_id)
    WHERE run_id = totals.run_id AND asin <> '')"""

CAPPED_DAILY_SALES_SQL = f"""
WITH {LANDED_SALES}
SELECT run_id, seller_id, scope, snapshot_date, parsed_orders_len AS orders_rows_count,
       items_rows_count, {_ASIN_ROW_COUNT} AS asin_stats_count, orders_count, units_sold,
       parsed_orders_len > coalesce(max_orders, 5000) OR coalesce(max_pages, 50) < (
           SELECT count(*) FROM decoded
           WHERE run_id = totals.run_id AND endpoint = 'orders' AND usable) AS exceeds_caps
FROM run_totals AS totals
"""


def sales_write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales job on outdated schemas; report inserted and rejected rows and dropped fields.

    The item table has not been migrated and requires an ASIN, and the country table requires a
    filter mode.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    empty_tables = sales_tables.build_tables(
        SalesRuns.blank(spark), inputs.marketplaces
    )
    legacy_items = empty_tables["order_items_raw"].drop(
        *StructType.fromDDL(ADDED_ITEM_COLUMNS).names
    )
    daily_agg = empty_tables["orders_daily_agg"]
    warehouse.table("order_items_raw").ensure(
        mark_required(legacy_items.schema, "asin")
    )
    warehouse.table("orders_daily_agg").ensure(
        mark_required(daily_agg.schema, "filter_mode")
    )
    run_daily_sales(inputs, warehouse)
    return get_write_report(warehouse)


SALES_WRITE_REPORT_SQL = f"""
WITH {LANDED_COUNTRY_SALES},
item_rows AS (FROM occurrences JOIN lines USING (run_id, amazon_order_id)),
built AS (
    SELECT run_id, 'orders_raw' AS table_name, false AS refused FROM occurrences
    UNION ALL SELECT run_id, 'order_items_raw', asin IS NULL FROM item_rows
    UNION ALL SELECT run_id, 'orders_daily_agg', filter_mode IS NULL
        FROM run_countries JOIN sales_runs USING (run_id)
    UNION ALL SELECT run_id, 'sales_asin_daily', false
        FROM (SELECT DISTINCT run_id, marketplace_id, asin FROM item_rows WHERE asin <> '')),
targets AS (
    SELECT run_id, scope, filter_mode IS NULL AS fails, unnest([
        'orders_raw', 'order_items_raw', 'orders_daily_agg', 'sales_asin_daily']) AS table_name
    FROM run_stages WHERE stage = 'complete' AND NOT dry)
SELECT run_id, table_name, count(refused) AS rows_built,
       if(fails, 0, count(*) FILTER (NOT refused)) AS inserted, count(*) FILTER (refused) AS failed,
       if(table_name = 'order_items_raw' AND rows_built > 0,
          ['country', 'marketplace_id', 'quantity_ordered', 'seller_sku'], []) AS dropped_fields,
       fails AND scope = 'EU' AND table_name = 'orders_daily_agg' AS eu_all_failed,
       if(fails, 'BQ_INSERT_FAILED', '200') AS status
FROM targets LEFT JOIN built USING (run_id, table_name)
GROUP BY run_id, table_name, scope, fails
"""


def ingest_and_validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed runs to a copy of the history tables, then verify and validate each run."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    history_tables = {
        target: inputs.read(source) for source, target in HISTORY_TO_LIVE_TABLE.items()
    }
    run_concurrently(
        spark, [partial(warehouse.copy_in, *table) for table in history_tables.items()]
    )
    return ingest_and_validate(inputs, warehouse)
