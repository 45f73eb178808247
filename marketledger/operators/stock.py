"""Current stock levels and stockouts, derived from the snapshot history.

Entries for the same ASIN within a run are summed, including duplicates. Runs are never summed:
both the EU and the UK run store the UK pool, and only the latest version is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketledger.functions.numbers import or_zero, total
from marketledger.operators.versions import newest_batch
from marketledger.sources.schemas import VERSION_KEY

POOL_KEY = ["seller_id", "inv_pool"]
STOCK_KEY = [*POOL_KEY, "asin"]


def daily_stock_window() -> WindowSpec:
    """Return a date-ordered window per product and pool, bounded in size by the number of days."""
    return Window.partitionBy(*STOCK_KEY).orderBy("snapshot_date")


def current_stock(stock_history: DataFrame) -> DataFrame:
    """Return product quantities from each pool's latest snapshot; ``qty_position`` is their sum."""
    quantity_cols = ["qty_available", "qty_inbound", "qty_reserved_effective"]
    return (
        newest_batch(stock_history, POOL_KEY, ["snapshot_date", *VERSION_KEY])
        .filter(F.col("asin") != "")
        .groupBy(*STOCK_KEY, "snapshot_date")
        .agg(
            F.count("*").alias("entries"),
            *[total(name).alias(name) for name in quantity_cols],
        )
        .withColumn("qty_position", F.expr(" + ".join(quantity_cols)))
    )


def get_latest_daily_entries(stock_history: DataFrame) -> DataFrame:
    """Return the entries with a non-empty ASIN from the latest run of each pool and day."""
    latest_entries = newest_batch(
        stock_history, [*POOL_KEY, "snapshot_date"], VERSION_KEY
    )
    return latest_entries.filter(F.col("asin") != "")


def aggregate_daily_stock(stock_history: DataFrame) -> DataFrame:
    """Aggregate to one *observation* per product, pool and day. Stock on missing days is unknown."""
    return (
        get_latest_daily_entries(stock_history)
        .groupBy(*STOCK_KEY, "snapshot_date")
        .agg(*[F.sum(name).alias(name) for name in ("qty_available", "qty_inbound")])
    )


def find_stockout_periods(observations: DataFrame) -> DataFrame:
    """Return each period of consecutive out-of-stock observations, with its restock date."""
    in_stock = F.col("qty_available") > 0
    # Gaps and islands: the running count of in-stock observations is constant during a stockout.
    window_cols = {
        "spell": F.count_if(in_stock).over(daily_stock_window()),
        "next_day": F.lead("snapshot_date").over(daily_stock_window()),
    }
    return (
        observations.withColumns(window_cols)
        .filter(~in_stock)
        .groupBy(*STOCK_KEY, "spell")
        .agg(
            F.min("snapshot_date").alias("first_day"),
            F.max("snapshot_date").alias("last_day"),
            F.count("*").alias("days_observed"),
            F.max_by("next_day", "snapshot_date").alias("restocked_on"),
            F.bool_or(F.col("qty_inbound") > 0).alias("had_inbound"),
        )
        .drop("spell")
    )


def with_previous_observation(observations: DataFrame) -> DataFrame:
    """Return each observation's quantity with the previous observation's date and quantity."""
    return observations.select(
        *STOCK_KEY,
        "snapshot_date",
        F.lag("snapshot_date").over(daily_stock_window()).alias("previous_date"),
        "qty_available",
        F.lag("qty_available").over(daily_stock_window()).alias("previous_qty"),
    )


def stock_transitions(lagged_observations: DataFrame) -> DataFrame:
    """Filter :func:`with_previous_observation` to rows where a product sold out or was restocked."""
    in_stock = F.col("qty_available") > 0
    return lagged_observations.filter(in_stock != (F.col("previous_qty") > 0)).select(
        *STOCK_KEY,
        "snapshot_date",
        F.when(in_stock, "restocked").otherwise("sold_out").alias("transition"),
        *["previous_date", "qty_available", "previous_qty"],
    )


def compute_remaining_fifo_lots(observations: DataFrame) -> DataFrame:
    """Return the lots that make up the last observed stock, assuming FIFO depletion.

    Each stock increase is a lot. The last observed quantity is allocated to the newest lots
    first, so decreases do not need to be replayed.
    """
    stock = F.greatest("qty_available", F.lit(0))
    newest_first = Window.partitionBy(*STOCK_KEY).orderBy(F.desc("snapshot_date"))
    later_days_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    previous_stock = F.lead(stock).over(newest_first)
    lots = observations.withColumns(
        {
            "units_received": F.greatest(stock - or_zero(previous_stock), F.lit(0)),
            "opening_stock": previous_stock.isNull(),
            "as_of": F.first("snapshot_date").over(newest_first),
            "last_stock": F.first(stock).over(newest_first),
        }
    )
    unallocated_units = F.col("last_stock") - or_zero(
        F.sum("units_received").over(later_days_window)
    )
    return lots.select(
        *STOCK_KEY,
        F.col("snapshot_date").alias("received_on"),
        "as_of",
        "units_received",
        F.least("units_received", unallocated_units).alias("units_left"),
        F.datediff("as_of", "snapshot_date").alias("age_days"),
        "opening_stock",
    ).filter("units_left > 0")
