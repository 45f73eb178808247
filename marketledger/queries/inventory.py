"""Inventory queries over raw API responses: FBA and AWD snapshot tables and run status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketledger.operators.inventory import build_awd_stock, build_fba_stock
from marketledger.operators.sales_runs import get_registered_runs
from marketledger.plans.inventory_snapshots import run_inventory_snapshots
from marketledger.plans.late_runs import complete_late_inventory
from marketledger.plans.warehouse import Warehouse
from marketledger.queries.shared_sql import PARSED_RESPONSES, quantity
from marketledger.sources.inputs import Inputs
from marketledger.sources.responses import stock_pages
from marketledger.streaming.inventory import InventoryRefresh
from marketledger.streaming.runner import replay

_RESERVED = "inventoryDetails.reservedQuantity"

# CTEs for the pools each inventory run requests and the entries ingested for those pools.
_LANDED_STOCK = f"""{PARSED_RESPONSES},
requests AS (
    SELECT run_id, seller_id, snapshot_date, endpoint, request_key
    FROM sync_runs JOIN (VALUES
        ('EU', 'fba', 'DE'), ('EU', 'fba', 'UK'), ('UK', 'fba', 'UK'), ('NA', 'fba', 'US'),
        ('NA', 'awd', 'US_AWD')) AS pools(scope, endpoint, request_key) USING (scope)
    WHERE job = 'inventory'),
entries AS (
    SELECT requests.*, request_key AS inv_pool, page_no, place AS entry_pos, record,
           record ->> '$.asin' AS asin
    FROM records JOIN requests USING (run_id, endpoint, request_key)),
fba AS (
    SELECT run_id, entries.inv_pool, page_no, entry_pos, seller_id, snapshot_date, asin,
           marketplace_id,
           {quantity("record", "inventoryDetails.fulfillableQuantity")} AS qty_available,
           {quantity("record", "inventoryDetails.inboundWorkingQuantity")}
               + {quantity("record", "inventoryDetails.inboundShippedQuantity")}
               + {quantity("record", "inventoryDetails.inboundReceivingQuantity")} AS qty_inbound,
           {quantity("record", f"{_RESERVED}.totalReservedQuantity")} AS qty_reserved_total,
           {quantity("record", f"{_RESERVED}.pendingCustomerOrderQuantity")}
               AS qty_reserved_customer_orders,
           if(qty_reserved_total < qty_reserved_customer_orders,
              0, qty_reserved_total - qty_reserved_customer_orders) AS qty_reserved_effective,
           record::VARCHAR AS raw_json_str
    FROM entries LEFT JOIN marketplaces ON country = request_key WHERE endpoint = 'fba'),
awd AS (
    SELECT run_id, page_no, entry_pos, seller_id, snapshot_date, inv_pool, asin,
           {quantity("record", "availableQuantity")} AS qty_available, 0::BIGINT AS qty_inbound,
           record::VARCHAR AS raw_json_str
    FROM entries WHERE endpoint = 'awd')"""


def inventory_fba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return available, inbound and reserved FBA stock per run, pool and entry."""
    inputs = Inputs(spark, data_dir)
    return build_fba_stock(*_read_runs_and_pages(inputs), inputs.marketplaces).drop(
        "ingested_at"
    )


INVENTORY_FBA_SQL = f"WITH {_LANDED_STOCK} SELECT * FROM fba"


def inventory_awd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AWD (bulk warehouse) stock per run and listing. Only the NA scope has AWD stock."""
    return build_awd_stock(*_read_runs_and_pages(Inputs(spark, data_dir))).select(
        *[
            "run_id",
            "page_no",
            "entry_pos",
            "seller_id",
            "snapshot_date",
            "inv_pool",
            "asin",
        ],
        *["qty_available", "qty_inbound", "raw_json_str"],
    )


INVENTORY_AWD_SQL = f"WITH {_LANDED_STOCK} SELECT * FROM awd"


def inventory_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the inventory job for all sellers and scopes and return one status row per run."""
    report = run_inventory_snapshots(Inputs(spark, data_dir), Warehouse.scratch(spark))
    return report.drop("dry", "inserted", "responses")


# CTEs for the stage of each inventory run and the entries written to the snapshot tables.
_STORED_STOCK = f"""{_LANDED_STOCK},
unread AS (
    SELECT run_id, endpoint FROM requests LEFT JOIN decoded USING (run_id, endpoint, request_key)
    WHERE usable IS NOT TRUE),
staged AS (
    SELECT *, CASE
        WHEN run_id IN (SELECT run_id FROM unread WHERE endpoint = 'fba') THEN 'fba_summary'
        WHEN run_id IN (SELECT run_id FROM unread WHERE endpoint = 'awd') THEN 'awd_summary'
        WHEN run_id IN (
            SELECT run_id FROM fba
            WHERE qty_available + qty_inbound + qty_reserved_effective IS NULL
            UNION SELECT run_id FROM awd WHERE qty_available IS NULL) THEN 'error'
        ELSE 'complete' END AS stage
    FROM sync_runs WHERE job = 'inventory'),
stored AS (
    SELECT stock.*, started_at
    FROM (FROM fba UNION ALL BY NAME FROM awd) AS stock JOIN staged USING (run_id)
    WHERE stage = 'complete' AND NOT dry)"""

INVENTORY_SNAPSHOT_JOB_SQL = f"""
WITH {_STORED_STOCK}
SELECT run_id, seller_id, scope, snapshot_date, stage = 'complete' AS ok, stage,
       if(ok, (SELECT count(*) FROM fba WHERE run_id = staged.run_id), NULL) AS fba_rows_count,
       if(ok, (SELECT count(*) FROM awd WHERE run_id = staged.run_id), NULL) AS awd_rows_count
FROM staged
"""


def complete_late_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load inventory runs with late-arriving responses and return the action per delivery and run.

    The first delivery contains page 1 of every pool, and the second adds the remaining pages.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    first_page_inputs = inputs.replacing(
        api_responses=inputs.read("api_responses").filter("page_no = 1")
    )
    first_report, second_report = (
        complete_late_inventory(delivery_inputs, warehouse).selectExpr(
            f"{delivery_no} AS delivery_no", "*"
        )
        for delivery_no, delivery_inputs in enumerate([first_page_inputs, inputs], 1)
    )
    return first_report.union(second_report)


_STORED_SNAPSHOTS = f"""
WITH {_STORED_STOCK}
SELECT run_id, stage, count(*) FILTER (inv_pool <> 'US_AWD') AS fba_rows,
       count(*) FILTER (inv_pool = 'US_AWD') AS awd_rows,
       coalesce(sum(qty_available), 0)::BIGINT AS qty_available
FROM staged LEFT JOIN stored USING (run_id) WHERE NOT dry GROUP BY ALL"""

COMPLETE_LATE_INVENTORY_JOB_SQL = f"""
WITH held AS (
    (WITH api_responses AS (FROM main.api_responses WHERE page_no = 1)
     SELECT 1 AS delivery_no, * FROM ({_STORED_SNAPSHOTS}))
    UNION ALL SELECT 2, * FROM ({_STORED_SNAPSHOTS})),
compared AS (
    SELECT *, fba_rows + awd_rows AS new_rows,
           lag(new_rows, 1, 0) OVER (PARTITION BY run_id ORDER BY delivery_no) AS old_rows
    FROM held)
SELECT delivery_no, run_id, stage,
       CASE WHEN old_rows = new_rows THEN 'unchanged' WHEN old_rows = 0 THEN 'added'
            WHEN new_rows = 0 THEN 'withdrawn' ELSE 'replaced' END AS action,
       fba_rows, awd_rows, qty_available
FROM compared
"""


def stream_inventory_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses into snapshots and return pool totals from each day's latest valid run."""
    inputs = Inputs(spark, data_dir)
    refresh = InventoryRefresh(inputs.marketplaces, Warehouse.scratch(spark))
    refresh.run(replay(inputs, "sync_runs"), replay(inputs, "api_responses"))
    return refresh.current_pools()


STREAM_INVENTORY_REFRESH_SQL = f"""
WITH {_STORED_STOCK}
SELECT DISTINCT ON (seller_id, inv_pool, snapshot_date)
       seller_id, inv_pool, snapshot_date, run_id, count(*) AS entries,
       sum(qty_available)::BIGINT AS qty_available, sum(qty_inbound)::BIGINT AS qty_inbound,
       coalesce(sum(qty_reserved_effective), 0)::BIGINT AS qty_reserved_effective
FROM stored GROUP BY seller_id, inv_pool, snapshot_date, run_id, started_at
ORDER BY started_at DESC, run_id DESC
"""


def _read_runs_and_pages(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    runs = get_registered_runs(inputs.read("sync_runs"), "inventory")
    return runs, stock_pages(inputs.responses_to_parse())
