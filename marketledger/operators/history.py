"""Query the append-only sales history for current state, restatements and date gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.functions.dates import epoch_hour, seconds_between
from marketledger.functions.scopes import is_country_row
from marketledger.operators.skew import lookup, with_previous_row
from marketledger.operators.versions import newest_batch, newest_row
from marketledger.session import checkpoint
from marketledger.sources.schemas import DAY_KEY, VERSION_KEY

COUNTRY_KEY = [*DAY_KEY, "country_code", "marketplace_id"]
ASIN_KEY = [*DAY_KEY, "marketplace_id", "asin"]


def get_current_country_sales(daily_agg: DataFrame) -> DataFrame:
    """Return the latest row for each day, country and marketplace, excluding total rows.

    Rows are selected per key, so an older row stays current until a newer run writes that key.
    """
    return newest_row(daily_agg.filter(is_country_row()), COUNTRY_KEY, VERSION_KEY)


def current_asin_sales(asin_daily: DataFrame) -> DataFrame:
    """Return deduplicated product sales from each day's latest run."""
    # Including country in the key lets Spark use a hash aggregate instead of a sort aggregate.
    dedup_key = [*ASIN_KEY, "country"]
    return newest_batch(asin_daily, DAY_KEY, VERSION_KEY).dropDuplicates(dedup_key)


def get_latest_batch(history: DataFrame) -> DataFrame:
    """Return each day's most recently ingested rows, including tied runs and duplicates."""
    return newest_batch(history, DAY_KEY, ["ingested_at"])


def first_day(history: DataFrame) -> Column:
    """Return the earliest ``snapshot_date`` as a scalar subquery."""
    return history.agg(F.min("snapshot_date")).scalar()


def last_day(history: DataFrame) -> Column:
    """Return the latest ``snapshot_date`` as a scalar subquery."""
    return history.agg(F.max("snapshot_date")).scalar()


def restatements(daily_agg: DataFrame) -> DataFrame:
    """Return rows that changed the order or unit counts published by an earlier run.

    Restatements are rare, so the affected keys are found first and only their rows are sorted.
    """
    measures = ["orders_count", "units_sold"]
    has_changed = F.expr(" OR ".join(f"min({name}) < max({name})" for name in measures))
    restated_keys = (
        daily_agg.groupBy(*COUNTRY_KEY)
        .agg(has_changed.alias("varies"))
        .filter("varies")
    )
    versions = checkpoint(
        lookup(daily_agg, restated_keys, COUNTRY_KEY, "left_semi")
        .select(*COUNTRY_KEY, *VERSION_KEY, *measures, "filter_mode")
        .distinct()
        .withColumn("hour", epoch_hour("ingested_at"))
    )
    return (
        with_previous_row(
            versions, COUNTRY_KEY, "hour", VERSION_KEY, [*measures, "filter_mode"]
        )
        .select(
            "run_id",
            "country_code",
            *DAY_KEY,
            "marketplace_id",
            F.col("previous.run_id").alias("previous_run_id"),
            F.expr("orders_count - previous.orders_count").alias("orders_delta"),
            F.expr("units_sold - previous.units_sold").alias("units_delta"),
            seconds_between("previous.ingested_at", "ingested_at").alias(
                "seconds_later"
            ),
            F.expr("NOT filter_mode <=> previous.filter_mode").alias("mode_changed"),
        )
        .filter("orders_delta != 0 OR units_delta != 0")
    )


def missing_day_ranges(daily_agg: DataFrame) -> DataFrame:
    """Return the gaps within the table's date range where a seller and scope have no stored run."""
    account_days = daily_agg.groupBy("seller_id", "scope").agg(
        F.sort_array(F.collect_set("snapshot_date")).alias("days")
    )
    # Compare adjacent stored dates, padding with sentinels to catch leading and trailing gaps.
    previous_days = F.concat(F.array(F.date_sub(first_day(daily_agg), 1)), "days")
    next_days = F.concat("days", F.array(F.date_add(last_day(daily_agg), 1)))
    return (
        account_days.withColumns({"before": previous_days, "after": next_days})
        .selectExpr("seller_id", "scope", "inline(arrays_zip(before, after))")
        .selectExpr(
            "seller_id",
            "scope",
            "date_add(before, 1) AS first_day",
            "date_sub(after, 1) AS last_day",
            "datediff(after, before) - 1 AS day_count",
        )
        .filter("day_count > 0")
    )
