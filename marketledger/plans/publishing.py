"""Register a warehouse in the catalog so other sessions can query it by name without setup.

Once it is published, every job updates the catalog with the tables, columns, date partitions and
runs that it adds.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketledger.operators.sales_runs import SalesRuns
from marketledger.operators.sales_tables import build_tables
from marketledger.plans.sales_store import DAILY_AGG_TABLE
from marketledger.plans.views import COUNTRY_VIEW, TOTAL_VIEW, define_shared_views
from marketledger.plans.warehouse import TABLE_LAYOUTS, Warehouse
from marketledger.session import materialize, run_concurrently, temporary_steps
from marketledger.sources.catalog import Dataset
from marketledger.sources.inputs import ALL_PARTITIONS, Inputs, Selection
from marketledger.sources.marketplaces import STANDARD_MARKETPLACES, Marketplaces
from marketledger.sources.responses import filter_by_runs
from marketledger.sources.schemas import INPUT_SCHEMAS, VERSION_KEY
from marketledger.sources.tables import Table

# Maps each history table to the quantity column summed in the dataset summary.
HISTORY_QUANTITY_COLUMNS = {
    "daily_agg_history": "units_sold",
    "asin_daily_history": "units_sold",
    "order_items_history": "quantity_ordered",
    "stock_history": "qty_available",
}


def publish_warehouse(warehouse: Warehouse, name: str) -> Dataset:
    """Publish the date-partitioned tables and both latest-sales views as dataset ``name``.

    This is a metadata-only operation and is safe to repeat. Without a metastore, it must be run in
    each Spark application. If there are no daily sales yet, the sales tables are created empty.
    """
    source_tables = ["daily_agg_history", DAILY_AGG_TABLE]
    if not any(warehouse.table(source).schema() for source in source_tables):
        empty_runs = SalesRuns.blank(warehouse.spark)
        for table, df in build_tables(
            empty_runs, Marketplaces(STANDARD_MARKETPLACES)
        ).items():
            warehouse.table(table).ensure(df.schema)

    dataset = warehouse.attach(name)
    for table in map(warehouse.table, TABLE_LAYOUTS):
        if table.schema():
            table.register(dataset)
    define_shared_views(
        dataset, [source for source in source_tables if dataset.has(source)]
    )
    return dataset


def migrate_histories(
    warehouse: Warehouse, schemas: Mapping[str, StructType] | None = None
) -> dict[str, list[str]]:
    """Create missing history tables, add missing columns and return the added columns per table.

    The input schemas are used unless overridden by ``schemas``. Existing rows are not rewritten.
    """
    added_columns = {}
    for name in HISTORY_QUANTITY_COLUMNS:
        table = warehouse.table(name)
        schema = (schemas or {}).get(name) or StructType.fromDDL(INPUT_SCHEMAS[name])
        table.ensure(schema)
        added_columns[name] = table.add_missing_columns(schema)
    return added_columns


def load_histories(
    inputs: Inputs,
    warehouse: Warehouse,
    before: datetime | None = None,
    days: Selection = ALL_PARTITIONS,
) -> None:
    """Backfill the history tables with rows ingested prior to ``before``, preserving duplicates.

    Rows are conformed to each target table's schema. Fully loaded runs are skipped based on row
    count alone, so the load is idempotent even after a schema migration.
    """

    def load_table(name: str) -> None:
        table = warehouse.table(name)
        source_df = days.apply(inputs.read(name))
        source_df = (
            source_df.filter(F.col("ingested_at") < before) if before else source_df
        )
        source_df = source_df.to(table.existing_schema())
        if table.has_files():
            source_df = filter_by_runs(
                source_df, _find_incomplete_runs(source_df, table, days)
            )
        table.append_missing(source_df)

    with temporary_steps():
        run_concurrently(
            warehouse.spark,
            [partial(load_table, name) for name in HISTORY_QUANTITY_COLUMNS],
        )


def summarize_dataset(dataset: Dataset) -> DataFrame:
    """Summarize rows, runs and quantity per seller and day for each history table and both views."""

    def summarize_relation(name: str, quantity_column: str) -> DataFrame:
        df = dataset.read(name)
        scope_or_pool = F.col("scope" if "scope" in df.columns else "inv_pool").alias(
            "scope_or_pool"
        )
        quantity = (
            F.col(quantity_column)
            if quantity_column in df.columns
            else F.lit(None).cast("bigint")
        )
        group_keys = [
            F.lit(name).alias("relation_name"),
            "seller_id",
            scope_or_pool,
            "snapshot_date",
        ]
        return df.groupBy(*group_keys).agg(
            F.count("*").alias("row_count"),
            F.count_distinct("run_id").alias("run_count"),
            F.max(F.struct(*VERSION_KEY)).run_id.alias("newest_run_id"),
            F.sum(quantity).alias("quantity"),
        )

    relations = HISTORY_QUANTITY_COLUMNS | dict.fromkeys(
        [COUNTRY_VIEW, TOTAL_VIEW], "units_sold"
    )
    return reduce(
        DataFrame.union,
        [summarize_relation(*relation) for relation in relations.items()],
    )


def _find_incomplete_runs(
    source_df: DataFrame, table: Table, days: Selection
) -> DataFrame:
    source_rows = source_df.selectExpr("run_id", "1 AS missing")
    target_rows = days.apply(table.read()).selectExpr("run_id", "-1 AS missing")
    count_diffs = (
        source_rows.union(target_rows)
        .groupBy("run_id")
        .agg(F.sum("missing").alias("missing"))
    )
    return materialize(count_diffs.filter("missing > 0"))
