"""Detect and repair duplicate and partial writes for each run in the sales history."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.functions.numbers import total
from marketledger.functions.scopes import ALL, TOTAL_COUNTRY, TOTAL_SCOPE
from marketledger.operators.skew import lookup, repeat_rows
from marketledger.session import materialize
from marketledger.sources.marketplaces import Marketplaces
from marketledger.sources.schemas import DAY_KEY, LINEAGE, VERSION_KEY

# Columns that are constant within a run and are copied to its restored total row.
_RUN_COLUMNS = ["filter_mode", "excluded_canceled_orders", "excluded_non_amazon_orders"]

# Upper bound on the steps Euclid's algorithm needs for two 64-bit integers.
_EUCLID_STEPS = 93


class DeduplicationResult(NamedTuple):
    """A table split into retained rows and removed duplicates."""

    kept: DataFrame
    removed: DataFrame


def without_copies(rows: DataFrame) -> DeduplicationResult:
    """Remove exact duplicates from a table whose rows should be unique within each run."""
    candidate_runs = (
        _count_row_hashes(rows).filter("copies > 1").select(*LINEAGE).distinct()
    )
    clean_rows, row_counts = _count_duplicates(rows, candidate_runs)
    return _split_duplicates(clean_rows, row_counts.withColumn("wanted", F.lit(1)))


def without_repeated_writes(rows: DataFrame) -> DeduplicationResult:
    """Remove duplicates caused by repeated writes from a table that allows legitimate duplicates.

    If a run was written n times, each row's count is a multiple of n. Counts are therefore divided
    by their greatest common divisor within the run, so an order listed twice still appears twice.
    """
    # Hash collisions can only increase the GCD, so no affected run is missed.
    candidate_runs = (
        _infer_write_counts(_count_row_hashes(rows))
        .filter("writes > 1")
        .select(*LINEAGE)
    )
    clean_rows, row_counts = _count_duplicates(rows, candidate_runs)
    with_write_counts = lookup(row_counts, _infer_write_counts(row_counts), LINEAGE)
    return _split_duplicates(
        clean_rows, with_write_counts.withColumn("wanted", F.expr("copies DIV writes"))
    )


def build_repair_report(
    daily_agg: DeduplicationResult,
    asin_daily: DeduplicationResult,
    items: DeduplicationResult,
    marketplaces: Marketplaces,
) -> DataFrame:
    """Report each run's removed row counts, missing countries, restored total and ``needs_rerun``.

    A missing total is restored only if all countries are present. A day needs a rerun if its
    latest run is missing a country or has sales but no product rows. The ``shared`` struct holds
    the run-level columns.
    """
    has_sales = F.col("units_sold") > 0
    removed_rows = {
        "agg_rows_removed": daily_agg.removed,
        "asin_rows_removed": asin_daily.removed,
        "item_rows_removed": items.removed,
    }
    report_inputs = [
        daily_agg.kept,
        asin_daily.kept.select(*LINEAGE, F.lit(True).alias("has_products")),
        items.kept.select(*LINEAGE),
        *[
            rows.select(*LINEAGE, F.lit(1).alias(name))
            for name, rows in removed_rows.items()
        ],
    ]
    countries = F.coalesce(marketplaces.of_scope().country, F.array())
    code = F.col("country_code")
    known_code = F.when(
        F.array_contains(countries, code) | (code == TOTAL_COUNTRY), code
    )
    runs = materialize(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), report_inputs)
        .groupBy(*LINEAGE)
        .agg(
            *[total(name).alias(name) for name in removed_rows],
            F.collect_set(known_code).alias("codes"),
            F.sum("orders_count").alias("orders"),
            F.sum("units_sold").alias("units"),
            ((F.count_if(has_sales) > 0) & (F.count("has_products") == 0)).alias(
                "lacks_products"
            ),
            F.max(F.when(code.isNotNull(), F.struct(*_RUN_COLUMNS))).alias("shared"),
        )
        .withColumn(
            "missing_countries", F.sort_array(F.array_except(countries, "codes"))
        )
    )

    has_all_countries = F.size("missing_countries") == 0
    is_total_missing = (F.col("scope") == TOTAL_SCOPE) & ~F.array_contains(
        "codes", TOTAL_COUNTRY
    )
    latest_versions = runs.groupBy(*DAY_KEY).agg(
        F.max(F.struct(*VERSION_KEY)).alias("newest")
    )
    is_latest = F.struct(*VERSION_KEY).eqNullSafe(F.col("newest"))
    return lookup(runs, latest_versions, DAY_KEY, "left").select(
        *[*LINEAGE, *removed_rows, "missing_countries"],
        F.when(has_all_countries & is_total_missing, F.col("orders")).alias(
            "restored_orders"
        ),
        F.when(has_all_countries & is_total_missing, F.col("units")).alias(
            "restored_units"
        ),
        (is_latest & (~has_all_countries | F.col("lacks_products"))).alias(
            "needs_rerun"
        ),
        "shared",
    )


def get_restored_totals(report: DataFrame) -> DataFrame:
    """Return the total rows reconstructed by :func:`build_repair_report`."""
    return report.filter(F.isnotnull("restored_orders")).select(
        *LINEAGE,
        F.lit(TOTAL_COUNTRY).alias("country_code"),
        F.lit(ALL).alias("marketplace_id"),
        F.col("restored_orders").alias("orders_count"),
        F.col("restored_units").alias("units_sold"),
        "shared.*",
    )


def _count_row_hashes(rows: DataFrame) -> DataFrame:
    """Count occurrences of each row hash per run, which avoids shuffling full rows."""
    return rows.groupBy(*LINEAGE, F.xxhash64(*rows.columns)).agg(
        F.count("*").alias("copies")
    )


def _count_duplicates(
    rows: DataFrame, candidate_runs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return rows outside the candidate runs, and distinct candidate rows with their counts."""
    candidate_runs = materialize(candidate_runs)
    clean_rows, candidate_rows = (
        rows.join(candidate_runs, LINEAGE, how) for how in ("anti", "semi")
    )
    row_counts = candidate_rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    return clean_rows.select(*rows.columns), materialize(row_counts)


def _split_duplicates(
    clean_rows: DataFrame, row_counts: DataFrame
) -> DeduplicationResult:
    retained_rows, duplicate_rows = (
        repeat_rows(row_counts, F.expr(count_expr)).select(*clean_rows.columns)
        for count_expr in ("wanted", "copies - wanted")
    )
    return DeduplicationResult(clean_rows.union(retained_rows), duplicate_rows)


def _infer_write_counts(row_counts: DataFrame) -> DataFrame:
    # The collected set stays small: a run of n rows has fewer than sqrt(2n) distinct counts.
    divisor = F.aggregate(F.collect_set("copies"), F.lit(0).cast("bigint"), _gcd)
    return row_counts.groupBy(*LINEAGE).agg(divisor.alias("writes"))


def _gcd(one: Column, other: Column) -> Column:
    def step(pair: Column, _: Column) -> Column:
        return F.when(pair[1] == 0, pair).otherwise(F.array(pair[1], pair[0] % pair[1]))

    divisor = F.aggregate(
        F.sequence(F.lit(1), F.lit(_EUCLID_STEPS)), F.array(one, other), step
    )[0]
    return F.when(one == 0, other).otherwise(divisor)
