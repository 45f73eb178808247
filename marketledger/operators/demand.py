"""Demand rates per seller, scope and product.

Each time series has at most one row per day, so window partition size is bounded by the number
of days, regardless of seller size or product popularity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES_KEY = ["seller_id", "scope", "asin"]


def aggregate_daily_units(asin_sales: DataFrame) -> DataFrame:
    """Sum units sold across marketplaces for each series and day."""
    return asin_sales.groupBy(*SERIES_KEY, "snapshot_date").agg(
        F.sum("units_sold").alias("units_sold")
    )


def compute_sales_velocity(daily_units: DataFrame, end_date: Column) -> DataFrame:
    """Compute trailing 7-day and 28-day units for each day from a series' start to ``end_date``."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("snapshot_date")
    fill_end_date = F.coalesce(F.date_sub("next_day", 1), end_date)
    gap_filled = (
        daily_units.withColumn("next_day", F.lead("snapshot_date").over(series_window))
        .withColumn("quiet_until", fill_end_date)
        .selectExpr(
            "*", "posexplode(sequence(snapshot_date, quiet_until)) AS (days_later, day)"
        )
        .selectExpr(
            *SERIES_KEY,
            "day AS snapshot_date",
            "if(days_later = 0, units_sold, 0) AS units_sold",
        )
    )
    sale_date = F.when(F.col("units_sold") > 0, F.col("snapshot_date"))
    running_window = series_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = gap_filled.withColumns(
        {
            "units_so_far": F.sum("units_sold").over(running_window),
            "sold_on": F.max(sale_date).over(running_window),
        }
    )

    def trailing_units(days: int) -> Column:
        units = F.col("units_so_far") - F.lag("units_so_far", days, 0).over(
            series_window
        )
        return units.alias(f"units_{days}d")

    return running_totals.select(
        *gap_filled.columns,
        trailing_units(7),
        trailing_units(28),
        F.datediff("snapshot_date", "sold_on").alias("days_since_sale"),
    )


def smoothed_demand(
    daily_units: DataFrame, start_date: Column, alpha: float = 0.2
) -> DataFrame:
    """Estimate daily demand using Croston's method for intermittent demand.

    Demand size and the interval between sales are exponentially smoothed separately, both with
    smoothing factor ``alpha``. The first interval is measured from the day before ``start_date``.
    """

    def build_state(size: Column, interval: Column, day: Column) -> Column:
        return F.struct(
            size.cast("double").alias("demand_size"),
            interval.cast("double").alias("demand_interval"),
            day.alias("day"),
        )

    def smooth(estimate: Column, observed: Column) -> Column:
        return F.coalesce((1 - alpha) * estimate + alpha * observed, observed)

    def update_state(state: Column, sale: Column) -> Column:
        return build_state(
            smooth(state.demand_size, sale.units_sold),
            smooth(state.demand_interval, F.datediff(sale.snapshot_date, state.day)),
            sale.snapshot_date,
        )

    initial_state = build_state(F.lit(None), F.lit(None), F.date_sub("first_day", 1))
    return (
        daily_units.filter("units_sold > 0")
        .groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("snapshot_date", "units_sold"))).alias(
                "sales"
            )
        )
        .withColumn("first_day", start_date)
        .withColumn("final", F.aggregate("sales", initial_state, update_state))
        .selectExpr(
            *SERIES_KEY,
            "bigint(size(sales)) AS sale_days",
            "final.demand_size",
            "final.demand_interval",
            "final.demand_size / final.demand_interval AS daily_demand",
        )
    )
