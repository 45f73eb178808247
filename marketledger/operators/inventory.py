"""Build per-pool stock snapshots and inventory run statuses from landed API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.functions.numbers import or_zero, total
from marketledger.functions.scopes import AWD_POOL, AWD_SCOPE, fba_pools
from marketledger.operators.paging import PAGINATION_KEY
from marketledger.sources.marketplaces import Marketplaces
from marketledger.sources.responses import stock_entries

_ENTRY_COLUMNS = [
    "run_id",
    "inv_pool",
    "page_no",
    "entry_pos",
    "seller_id",
    "snapshot_date",
    "ingested_at",
    "asin",
]


def get_requested_pools(runs: DataFrame) -> DataFrame:
    """Return one row per run and inventory pool in its scope, with the pool's API ``endpoint``."""
    scope = F.col("scope")
    awd_pools = F.array_repeat(F.lit(AWD_POOL), (scope == AWD_SCOPE).cast("int"))
    pools = runs.withColumn(
        "inv_pool", F.explode(F.concat(fba_pools(scope), awd_pools))
    )
    endpoint = F.when(F.col("inv_pool") == AWD_POOL, "awd").otherwise("fba")
    return pools.withColumn("endpoint", endpoint)


def filter_requested_pages(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Filter pages or responses to the inventory pools in their run's scope."""
    return pages.join(_get_request_keys(runs), PAGINATION_KEY, "left_semi")


def build_fba_stock(
    runs: DataFrame, pages: DataFrame, marketplaces: Marketplaces
) -> DataFrame:
    """Return fulfilment centre (FBA) stock, one row per entry, without aggregating by ASIN.

    Stock reserved for customer orders is treated as sold, so it is excluded from
    ``qty_reserved_effective``.
    """
    net_reserved = F.col("qty_reserved_total") - F.col("qty_reserved_customer_orders")
    return _get_requested_entries(runs, pages, "fba").select(
        *_ENTRY_COLUMNS,
        marketplaces.id_of_country("inv_pool").alias("marketplace_id"),
        "qty_available",
        "qty_inbound",
        "qty_reserved_total",
        "qty_reserved_customer_orders",
        F.when(net_reserved < 0, 0)
        .otherwise(net_reserved)
        .alias("qty_reserved_effective"),
        "raw_json_str",
    )


def build_awd_stock(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return bulk warehouse (AWD) stock, one row per listing."""
    entries = _get_requested_entries(runs, pages, "awd")
    return entries.select(
        *_ENTRY_COLUMNS, "qty_available", "qty_inbound", "raw_json_str"
    )


def compute_inventory_status(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``ok`` and ``stage`` to each run, plus FBA and AWD row counts for complete runs.

    A run fails at ``fba_summary`` or ``awd_summary`` if a pool has no pages or an unusable page,
    and at ``error`` if a quantity cannot be parsed. ``responses`` counts pages across its pools.
    """
    request_stats = pages.groupBy(*PAGINATION_KEY).agg(
        F.bool_and("usable").alias("readable"),
        F.bool_or("has_bad_quantity").alias("has_bad_quantity"),
        F.sum("record_count").alias("entries"),
        F.count("*").alias("pages"),
    )
    is_fba = F.col("endpoint") == "fba"
    is_unreadable = ~F.coalesce("readable", F.lit(False))
    failed_stage = (
        F.when(F.bool_or(is_unreadable & is_fba), "fba_summary")
        .when(F.bool_or(is_unreadable), "awd_summary")
        .when(F.bool_or("has_bad_quantity"), "error")
    )
    run_results = (
        _get_request_keys(runs)
        .join(request_stats, PAGINATION_KEY, "left")
        .groupBy("run_id")
        .agg(
            failed_stage.alias("failed_stage"),
            total("entries", is_fba).alias("fba_rows_count"),
            total("entries", ~is_fba).alias("awd_rows_count"),
            F.sum("pages").alias("responses"),
        )
    )
    is_complete = F.isnull("failed_stage")

    def count_if_complete(count_col: str) -> Column:
        return F.when(is_complete, or_zero(count_col)).alias(count_col)

    return runs.join(run_results, "run_id", "left").select(
        *runs.columns,
        is_complete.alias("ok"),
        F.coalesce("failed_stage", F.lit("complete")).alias("stage"),
        count_if_complete("fba_rows_count"),
        count_if_complete("awd_rows_count"),
        or_zero("responses").alias("responses"),
    )


def aggregate_pool_totals(stock: DataFrame) -> DataFrame:
    """Count entries and sum available, inbound and effective reserved units per run and pool."""
    quantity_columns = ["qty_available", "qty_inbound", "qty_reserved_effective"]
    return stock.groupBy(
        "seller_id", "inv_pool", "snapshot_date", "run_id", "ingested_at"
    ).agg(
        F.count("*").alias("entries"),
        *[total(name).alias(name) for name in quantity_columns],
    )


def _get_request_keys(runs: DataFrame) -> DataFrame:
    return get_requested_pools(runs).selectExpr(
        "run_id", "endpoint", "inv_pool AS request_key"
    )


def _get_requested_entries(
    runs: DataFrame, pages: DataFrame, endpoint: str
) -> DataFrame:
    entries = stock_entries(pages.filter(F.col("endpoint") == endpoint))
    return entries.join(get_requested_pools(runs), ["run_id", "endpoint", "inv_pool"])
