"""Data quality checks on the sales tables: duplicate keys, totals and rerun reproducibility."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketledger.functions.numbers import or_zero, total
from marketledger.functions.scopes import TOTAL_SCOPE, is_country_row, is_total_row
from marketledger.operators.digests import multiset_digest
from marketledger.operators.history import COUNTRY_KEY, get_latest_batch
from marketledger.operators.skew import lookup
from marketledger.operators.versions import get_top_n_per_key, newest_row
from marketledger.session import checkpoint, materialize
from marketledger.sources.schemas import DAY_KEY, VERSION_KEY

# Keys expected to be unique within the latest batch of the item and product tables.
ITEM_CHECK_KEY = ["amazon_order_id", "asin", "marketplace_id", "country"]
ASIN_CHECK_KEY = ["country", "marketplace_id", "asin"]

_BATCH = [*DAY_KEY, "ingested_at"]


def build_expected_days(
    tables: Sequence[DataFrame], days: Sequence[date] | None = None
) -> DataFrame:
    """Cross every seller and scope in ``tables`` with ``days`` (default: all dates in the tables).

    Days with no data for a seller must also be checked, even though no table has a row for them.
    """
    day_keys = reduce(DataFrame.union, [table.select(*DAY_KEY) for table in tables])
    if days is None:
        day_keys = checkpoint(day_keys.distinct())
        calendar = day_keys.agg(F.collect_set("snapshot_date")).scalar()
    else:
        calendar = F.lit(sorted(set(days))).cast("array<date>")
    accounts = (
        day_keys.select("seller_id", "scope")
        .distinct()
        .withColumn("calendar", calendar)
    )
    return accounts.selectExpr(
        "seller_id", "scope", "explode(calendar) AS snapshot_date"
    )


def count_rows_and_keys(
    history: DataFrame, key: Sequence[str], prefix: str
) -> DataFrame:
    """Return the timestamp, row count and distinct non-null key count of each day's latest batch."""
    key_not_null = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in key))
    counts = _aggregate_latest_batch(
        history.groupBy(*_BATCH, *key).count(),
        F.sum("count").alias(f"{prefix}_row_count"),
        F.count_if(key_not_null).alias(f"{prefix}_distinct_key_count"),
    )
    return counts.withColumnRenamed("ingested_at", f"{prefix}_latest_ingested_at")


def count_country_rows(daily_agg: DataFrame) -> DataFrame:
    """Count duplicate country keys and summary rows in each day's latest batch."""
    return _aggregate_latest_batch(
        daily_agg.groupBy(*COUNTRY_KEY, "ingested_at").count(),
        F.count_if(F.col("count") > 1).alias("duplicate_group_count"),
        total("count", is_total_row()).alias("summary_rows"),
    ).drop("ingested_at")


def build_validation_report(
    days: DataFrame,
    items: DataFrame,
    asin_daily: DataFrame,
    daily_agg: DataFrame,
    latest_totals: DataFrame,
) -> DataFrame:
    """Run the five warehouse checks for each seller, scope and day in ``days``.

    Days without data have no duplicates but fail the total checks. Non-EU scopes also lack a total.
    """
    checks = [
        count_rows_and_keys(items, ITEM_CHECK_KEY, "items"),
        count_rows_and_keys(asin_daily, ASIN_CHECK_KEY, "asin"),
        count_country_rows(daily_agg),
        latest_totals.groupBy(*DAY_KEY).agg(F.count("*").alias("view_rows")),
    ]
    report = days.join(_combine_daily_checks(checks), DAY_KEY, "left")
    result_exprs = {
        "duplicates_result": _pass_or_fail(F.col("duplicate_group_count") == 0),
        "total_row_result": _pass_or_fail(F.col("summary_rows") == 1),
        "total_view_result": _pass_or_fail(F.col("view_rows") == 1),
    }
    filled_report = report.fillna(0, ["duplicate_group_count", "summary_rows"])
    return filled_report.withColumns(result_exprs).drop("view_rows")


def duplicate_item_keys(items: DataFrame) -> DataFrame:
    """Find duplicate keys in each day's latest batch and classify the likely cause.

    The key excludes the SKU, so an order with two lines for one product is also reported. That is
    harmless, unlike a run written twice or two runs in the same second.
    """
    cause = (
        F.when(F.col("run_count") > 1, "tied_runs")
        .when(F.col("distinct_lines") < F.col("row_count"), "repeated_write")
        .otherwise("separate_lines")
    )
    key = [*DAY_KEY, *ITEM_CHECK_KEY]
    latest_batch = get_latest_batch(items).dropna(subset=ITEM_CHECK_KEY)
    # Duplicates are rare, so find their keys first and compare only those records.
    duplicate_keys = (
        latest_batch.groupBy(*key, "ingested_at").count().filter("count > 1")
    )
    return (
        lookup(items, duplicate_keys, [*key, "ingested_at"], "left_semi")
        .groupBy(*key)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("run_id").alias("run_count"),
            F.count_distinct("raw_json_str").alias("distinct_lines"),
        )
        .withColumn("cause", cause)
    )


def check_rerun_reproducibility(history: DataFrame) -> DataFrame:
    """Check whether each day's two latest versions have the same rows, ignoring lineage columns.

    Rows are compared as multisets, so a run written twice differs from one written once. Digests
    are compared first, and rows are shuffled only for the days whose digests differ.
    """
    content_cols = [name for name in history.columns if name not in VERSION_KEY]
    versions = history.groupBy(*DAY_KEY, *VERSION_KEY).agg(
        multiset_digest(content_cols).alias("digest")
    )
    version = F.struct(*VERSION_KEY, "digest")
    version_pairs = materialize(
        get_top_n_per_key(versions, DAY_KEY, [F.desc(name) for name in VERSION_KEY], 2)
        .groupBy(*DAY_KEY)
        .agg(F.max(version).alias("newer"), F.min(version).alias("older"))
        .filter("newer != older")
        .withColumn("reproducible", F.expr("newer.digest = older.digest"))
    )

    mismatched_versions = version_pairs.filter("NOT reproducible").selectExpr(
        *DAY_KEY,
        """stack(2, newer.ingested_at, newer.run_id, 1, older.ingested_at, older.run_id, -1)
            AS (ingested_at, run_id, side)""",
    )
    count_diff = F.col("surplus")
    mismatch_counts = (
        history.join(materialize(mismatched_versions), [*DAY_KEY, *VERSION_KEY])
        .groupBy(*content_cols)
        .agg(F.sum("side").alias("surplus"))
        .groupBy(*DAY_KEY)
        .agg(
            total(count_diff, count_diff > 0).alias("only_in_newer"),
            total(-count_diff, count_diff < 0).alias("only_in_older"),
        )
    )
    return version_pairs.join(mismatch_counts, DAY_KEY, "left").select(
        *DAY_KEY,
        *[
            F.col(f"{side}.run_id").alias(f"{side}_run_id")
            for side in ("newer", "older")
        ],
        *[or_zero(name).alias(name) for name in ("only_in_newer", "only_in_older")],
        "reproducible",
    )


def reconcile_eu_total(daily_agg: DataFrame) -> DataFrame:
    """Compare each day's current EU total with the sum of its current country rows.

    They can differ because the latest row is selected per key. ``stale_rows`` counts the selected
    rows that come from an older run.
    """
    day_key = ["seller_id", "snapshot_date"]
    latest_rows = newest_row(
        daily_agg.filter(F.col("scope") == TOTAL_SCOPE), COUNTRY_KEY, VERSION_KEY
    )
    latest_run_id = (
        F.max(F.struct(*VERSION_KEY)).over(Window.partitionBy(*day_key)).run_id
    )
    is_total = is_total_row()
    is_country = is_country_row()
    totals_match = F.expr(
        "total_orders = country_orders AND total_units = country_units"
    )
    result = F.when(F.isnull("total_orders"), "NO_TOTAL").otherwise(
        _pass_or_fail(totals_match)
    )
    return (
        latest_rows.withColumn("is_stale", F.col("run_id") != latest_run_id)
        .groupBy(*day_key)
        .agg(
            F.max(F.when(is_total, F.col("orders_count"))).alias("total_orders"),
            F.max(F.when(is_total, F.col("units_sold"))).alias("total_units"),
            total("orders_count", is_country).alias("country_orders"),
            total("units_sold", is_country).alias("country_units"),
            F.count_if(F.col("is_stale") & (is_total | is_country)).alias("stale_rows"),
        )
        .withColumn("result", result)
    )


def reconcile_asin_units(daily_agg: DataFrame, asin_daily: DataFrame) -> DataFrame:
    """Compare each run's country units with its product units to detect partial writes.

    Lines without an ASIN count only toward country units, so ``ASIN_SHORT`` can be harmless.
    """
    countries = daily_agg.filter(is_country_row()).selectExpr(
        "run_id", "country_code AS country", "units_sold AS country_units"
    )
    products = asin_daily.dropDuplicates(
        ["run_id", "country", "marketplace_id", "asin"]
    )
    country_units = F.col("country_units")
    asin_units = F.col("asin_units")
    result = (
        F.when(country_units.isNull(), "NO_COUNTRY_ROW")
        .when(asin_units.isNull() & (country_units > 0), "NO_ASIN_ROWS")
        .when(asin_units > country_units, "ASIN_EXCEEDS")
        .when(asin_units < country_units, "ASIN_SHORT")
        .otherwise("MATCH")
    )
    return (
        products.selectExpr("run_id", "country", "units_sold AS asin_units")
        .unionByName(countries, allowMissingColumns=True)
        .groupBy("run_id", "country")
        .agg(
            F.max(country_units).alias("country_units"),
            F.sum(asin_units).alias("asin_units"),
        )
        .withColumn("result", result)
    )


def _aggregate_latest_batch(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate every batch and keep each day's latest, using a single scan and no join."""
    batches = df.dropna(subset=_BATCH).groupBy(*_BATCH).agg(*agg_exprs)
    return newest_row(batches, DAY_KEY, ["ingested_at"])


def _combine_daily_checks(checks: Sequence[DataFrame]) -> DataFrame:
    """Merge checks into one row per day. Each has its own columns and at most one row per day."""
    # Union instead of chaining joins on partition columns: dynamic partition pruning would copy
    # all earlier joins into each later one, and the query plan would grow exponentially.
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), checks)
    agg_exprs = [
        F.max(name).alias(name) for name in unioned.columns if name not in DAY_KEY
    ]
    return unioned.groupBy(*DAY_KEY).agg(*agg_exprs)


def _pass_or_fail(passed: Column) -> Column:
    return F.when(passed, "PASS").otherwise("FAIL")
