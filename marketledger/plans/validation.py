"""The data quality validation job and the end-to-end ingestion and validation pipeline."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.functions.scopes import TOTAL_SCOPE, is_country_row
from marketledger.operators.quality import (
    duplicate_item_keys,
    build_expected_days,
    build_validation_report,
)
from marketledger.operators.replies import verify_replies
from marketledger.plans.daily_sales import REPLY_COLUMNS, run_daily_sales
from marketledger.plans.sales_store import SalesStore
from marketledger.plans.views import TOTAL_VIEW, create_country_view, create_total_view
from marketledger.plans.warehouse import Warehouse
from marketledger.sources.catalog import Dataset
from marketledger.sources.inputs import (
    ALL_PARTITIONS,
    Inputs,
    Selection,
    collect_snapshot_dates,
)
from marketledger.sources.schemas import DAY_KEY

# Maps each history table to the corresponding live table written by the sales job.
HISTORY_TO_LIVE_TABLE = {
    "order_items_history": "order_items_raw",
    "asin_daily_history": "sales_asin_daily",
    "daily_agg_history": "orders_daily_agg",
}

# Failure conditions for the five checks. Only TOTAL_SCOPE has a total to check.
_FAILURE_CONDITIONS = {
    "item_keys": "items_row_count != items_distinct_key_count",
    "asin_keys": "asin_row_count != asin_distinct_key_count",
    "duplicates": "duplicates_result = 'FAIL'",
    "total_row": f"scope = '{TOTAL_SCOPE}' AND total_row_result = 'FAIL'",
    "total_view": f"scope = '{TOTAL_SCOPE}' AND total_view_result = 'FAIL'",
}

_IS_ACCEPTED = """
    verdict = 'OK' AND (dry OR (
        sound AND orders_count = stored_orders_count AND units_sold = stored_units_sold))"""


@dataclass(frozen=True)
class SalesHistory:
    """The three stored sales tables.

    ``view_source`` is the source for the latest-sales views, or a dataset that already contains
    them. ``runs`` holds the run outcomes committed with the rows, if available.
    """

    items: DataFrame
    asin_daily: DataFrame
    daily_agg: DataFrame
    view_source: str | DataFrame | Dataset
    runs: DataFrame | None = None

    @classmethod
    def of_inputs(cls, inputs: Inputs) -> SalesHistory:
        """Read the history tables from an input folder."""
        return cls(
            *map(inputs.read, HISTORY_TO_LIVE_TABLE), inputs.path("daily_agg_history")
        )

    @classmethod
    def of_copies(cls, warehouse: Warehouse) -> SalesHistory:
        """Read the history tables from a warehouse."""
        tables = [warehouse.table(name).read() for name in HISTORY_TO_LIVE_TABLE]
        return cls(*tables, tables[-1])

    @classmethod
    def of_warehouse(
        cls, warehouse: Warehouse, selection: Selection = ALL_PARTITIONS
    ) -> SalesHistory:
        """Read the output of the batch and streaming daily sales jobs from a single snapshot."""
        store = SalesStore(warehouse).pinned()
        tables = [
            store.read(name, selection) for name in HISTORY_TO_LIVE_TABLE.values()
        ]
        return cls(*tables, store.read("orders_daily_agg"), store.runs(selection))

    @classmethod
    def of_dataset(cls, dataset: Dataset) -> SalesHistory:
        """Read a dataset's history and live sales tables, unioning them where both exist."""

        def union_published_tables(*names: str) -> DataFrame:
            first_df, *other_dfs = [
                dataset.read(n) for n in list(filter(dataset.has, names)) or names
            ]
            return (
                first_df.unionByName(*other_dfs, allowMissingColumns=True)
                if other_dfs
                else first_df
            )

        return cls(
            *[
                union_published_tables(*names)
                for names in HISTORY_TO_LIVE_TABLE.items()
            ],
            dataset,
        )

    def latest_totals(self) -> DataFrame:
        """Return the latest-totals view, first creating both views if there is no dataset."""
        if isinstance(self.view_source, Dataset):
            return self.view_source.read(TOTAL_VIEW)
        create_country_view(self.daily_agg.sparkSession, self.view_source)
        return create_total_view(self.daily_agg.sparkSession, self.view_source)


def validate_history(
    history: SalesHistory,
    selection: Selection = ALL_PARTITIONS,
    days: DataFrame | None = None,
) -> DataFrame:
    """Run the five data quality checks, the last of which validates the latest-totals view.

    The checks cover the sellers, scopes and dates in ``days``. This defaults to every stored seller
    and scope on every stored date, or on the dates listed in ``selection``.
    """
    totals = history.latest_totals()
    tables = [history.items, history.asin_daily, history.daily_agg]
    if days is None:
        days = build_expected_days(tables, selection.days)
    return build_validation_report(
        *[selection.apply(df) for df in (days, *tables, totals)]
    )


def failed_checks() -> Column:
    """Return the names of the applicable checks that failed for a :func:`validate_history` row."""
    failed_names = [
        F.when(F.expr(condition), name)
        for name, condition in _FAILURE_CONDITIONS.items()
    ]
    return F.array_compact(F.array(*failed_names))


def evaluate_daily_validity(
    history: SalesHistory,
    selection: Selection = ALL_PARTITIONS,
    days: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`validate_history` and add an overall pass/fail flag per day, ``sound``.

    Duplicate item keys are harmless when an order has two lines for the same product or was listed
    twice. The latter count as ``relisted_item_keys`` if the run's row count matches its committed
    count. Duplicates caused by confirmed or possible double writes, or by tied runs, count as
    ``repeated_item_keys``.
    """
    duplicate_counts = (
        duplicate_item_keys(selection.apply(history.items))
        .groupBy(*DAY_KEY)
        .agg(
            F.count_if(F.col("cause") == "repeated_write").alias("identical"),
            F.count_if(F.col("cause") == "tied_runs").alias("tied"),
        )
    )
    checks = validate_history(history, selection, days).join(
        duplicate_counts, DAY_KEY, "left"
    )
    relisted_count = F.when(
        F.expr("items_row_count = committed"), F.col("identical")
    ).otherwise(0)
    other_checks_pass = F.size(F.array_remove(failed_checks(), "item_keys")) == 0
    return (
        _with_committed_items(
            checks.fillna(0, ["identical", "tied"]), history.runs, selection
        )
        .withColumn("relisted_item_keys", relisted_count)
        .withColumn(
            "repeated_item_keys", F.expr("identical - relisted_item_keys + tied")
        )
        .withColumn("sound", other_checks_pass & (F.col("repeated_item_keys") == 0))
        .drop("identical", "tied", "committed")
    )


def ingest_and_validate(
    inputs: Inputs, warehouse: Warehouse, selection: Selection = ALL_PARTITIONS
) -> DataFrame:
    """Ingest and verify the landed sales runs, refresh the views and validate the affected days.

    Returns one row per run: its report, the ``verdict`` on its reply, its stored metrics and the
    check results for its day. A run is ``accepted`` if its verdict is OK and, except for dry runs,
    its day passes validation and its stored metrics reconcile with the source data.
    """
    report = run_daily_sales(inputs, warehouse, selection, replies=True)
    verified_runs = verify_replies(report).select(
        *report.columns, "verdict", "failed_assertions"
    )

    affected_partitions = replace(selection, days=collect_snapshot_dates(report))
    history = SalesHistory.of_warehouse(warehouse, affected_partitions)
    stored_metrics = _aggregate_stored_metrics(history.daily_agg)
    return (
        verified_runs.join(stored_metrics, "run_id", "left")
        .fillna(0, stored_metrics.columns[1:])
        .join(
            evaluate_daily_validity(
                history, affected_partitions, report.select(*DAY_KEY).distinct()
            ),
            DAY_KEY,
        )
        .withColumn("accepted", F.expr(_IS_ACCEPTED))
        .selectExpr("run_id", "* EXCEPT (run_id)")
        .drop(*REPLY_COLUMNS)
    )


def _with_committed_items(
    checks: DataFrame, runs: DataFrame | None, selection: Selection
) -> DataFrame:
    """Add ``committed``: the item row count recorded at commit time for each day's latest batch."""
    if runs is None:
        return checks.withColumn("committed", F.lit(None).cast("bigint"))
    batch_counts = (
        selection.apply(runs)
        .groupBy(*DAY_KEY, F.col("ingested_at").alias("items_latest_ingested_at"))
        .agg(F.sum(F.col("stored_rows")["order_items_raw"]).alias("committed"))
    )
    return checks.join(batch_counts, batch_counts.columns[:-1], "left").select(
        *checks.columns, "committed"
    )


def _aggregate_stored_metrics(daily_agg: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(f"stored_{name}") for name in ("orders_count", "units_sold")
    ]
    return daily_agg.filter(is_country_row()).groupBy("run_id").agg(*sums)
