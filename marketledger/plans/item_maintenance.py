"""Item table maintenance: schema migration, repair and compaction."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketledger.operators.item_repair import backfill_legacy_rows
from marketledger.operators.versions import newest_batch, get_older_batches
from marketledger.plans.warehouse import Warehouse
from marketledger.session import checkpoint
from marketledger.sources.schemas import DAY_KEY, INPUT_SCHEMAS, VERSION_KEY

ADDED_ITEM_COLUMNS = """
    seller_sku string, quantity_ordered bigint, country string, marketplace_id string"""


@dataclass(frozen=True)
class MigrationResult:
    """The schema changes applied by a migration."""

    added_columns: list[str]
    created_asin_table: bool


def migrate(warehouse: Warehouse) -> MigrationResult:
    """Add the four newer columns to the item table and create the product table, if missing.

    Existing rows are not rewritten. The migration is idempotent and safe to restart.
    """
    items = warehouse.table("order_items_raw")
    asin_daily = warehouse.table("sales_asin_daily")
    added_columns = items.add_missing_columns(StructType.fromDDL(ADDED_ITEM_COLUMNS))
    is_new_table = asin_daily.schema() is None
    asin_daily.ensure(StructType.fromDDL(INPUT_SCHEMAS["asin_daily_history"]))
    return MigrationResult(added_columns, is_new_table)


def compute_migration_coverage(items: DataFrame) -> DataFrame:
    """Return daily item row counts and completeness metrics for the added columns."""
    return items.groupBy(*DAY_KEY).agg(
        F.count("*").alias("row_count"),
        F.count("seller_sku").alias("sku_rows"),
        F.count("country").alias("country_rows"),
        F.count("marketplace_id").alias("marketplace_rows"),
        F.sum("quantity_ordered").alias("quantity_sum"),
    )


def repair_items(items: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish repaired ``items`` under ``order_items_repaired`` and return the backfilled rows."""
    backfilled = checkpoint(backfill_legacy_rows(items))
    all_items = backfilled.unionByName(items.filter("marketplace_id IS NOT NULL"))
    warehouse.publish("order_items_repaired", {"items": all_items})
    return backfilled


def compact_items(items: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Split ``items`` into each day's latest run and an archive, and return the stored row counts.

    Both tables are published atomically as ``current`` and ``archive`` under
    ``order_items_compacted``, so they always reflect the same input snapshot.
    """
    tables = {
        "current": newest_batch(items, DAY_KEY, VERSION_KEY),
        "archive": get_older_batches(items, DAY_KEY, VERSION_KEY),
    }
    warehouse.publish("order_items_compacted", tables)
    current, archive = (
        warehouse.published("order_items_compacted", name) for name in tables
    )
    current_by_run = current.read().groupBy(
        *DAY_KEY, F.col("run_id").alias("kept_run_id")
    )
    archive_counts = (
        archive.read()
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("archived_rows"),
            F.count_distinct(*VERSION_KEY).alias("archived_versions"),
        )
    )
    counts = current_by_run.agg(F.count("*").alias("kept_rows")).join(
        archive_counts, DAY_KEY, "left"
    )
    return counts.fillna(0, ["archived_rows", "archived_versions"])
