"""Compute the changes needed to merge an incoming batch into a current-state table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.operators.history import ASIN_KEY
from marketledger.operators.order_feed import ORDER_KEY, STATE_ORDER
from marketledger.sources.schemas import DAY_KEY, VERSION_KEY

ASIN_MEASURES = ["orders_count", "units_sold", "canceled_orders"]


def summarize_orders(order_records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each order's latest state, earliest ``first_received_at`` and any ``extra_aggs``.

    Re-aggregating partial summaries gives the same result as aggregating all rows at once, so
    arrival order and batch boundaries do not matter.
    """
    excluded = {*ORDER_KEY, *STATE_ORDER, "first_received_at"}
    state_cols = [
        *STATE_ORDER,
        *[name for name in order_records.columns if name not in excluded],
    ]
    return (
        order_records.groupBy(*ORDER_KEY)
        .agg(
            F.max(F.struct(*state_cols)).alias("newest"),
            F.min("first_received_at").alias("first_received_at"),
            *extra_aggs,
        )
        .selectExpr("newest.*", "* EXCEPT (newest)")
    )


def find_superseded_days(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the day keys in ``incoming`` that are missing from ``stored`` or have a newer run."""

    def get_latest_versions(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(*DAY_KEY).agg(F.max(F.struct(*VERSION_KEY)).alias(alias))

    joined = get_latest_versions(incoming, "offered").join(
        get_latest_versions(stored, "held"), DAY_KEY, "left"
    )
    return joined.filter("held IS NULL OR held < offered").select(*DAY_KEY)


def build_asin_change_log(old_sales: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``old_sales`` into ``new_sales``."""
    measures = F.struct(*ASIN_MEASURES)
    action = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return (
        old_sales.select(*ASIN_KEY, measures.alias("old"))
        .join(new_sales.select(*ASIN_KEY, measures.alias("new")), ASIN_KEY, "full")
        .filter("NOT old <=> new")
        .select(
            *ASIN_KEY,
            action.alias("action"),
            "new.*",
            F.col("old.units_sold").alias("old_units_sold"),
        )
    )
