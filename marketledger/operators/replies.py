"""Build the JSON reply for each daily run and run acceptance checks on replies."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.functions.dates import day_end, day_start, iso_utc
from marketledger.functions.json_values import (
    field,
    members,
    object_keys,
    with_parsed_object,
)
from marketledger.functions.numbers import or_zero
from marketledger.functions.scopes import is_country_row
from marketledger.functions.text import non_empty
from marketledger.operators.debug_sections import (
    build_debug_sections,
    is_debug_requested,
)
from marketledger.operators.run_diagnostics import item_stats_by_country
from marketledger.operators.run_status import SUMMARY_COUNT_COLUMNS, with_asin_row_count
from marketledger.operators.sales_runs import SalesRuns
from marketledger.operators.sales_tables import orders_daily_agg
from marketledger.operators.skew import lookup
from marketledger.operators.write_counts import STRICT_TABLE
from marketledger.sources.marketplaces import Marketplaces
from marketledger.sources.schemas import SALES_TABLES

# Statistics required for every country in a detailed reply.
COUNTRY_STATISTICS = [
    "orders_in_batch",
    "items_fetched",
    "items_after_filter",
    "first_error",
    "http_status",
    "api_status",
]


def with_reply(
    statuses: DataFrame,
    sales: SalesRuns,
    api_responses: DataFrame,
    marketplaces: Marketplaces,
) -> DataFrame:
    """Add a JSON ``reply`` to each run's status, with outcome, metrics, time window and breakdown.

    ``bq`` holds the status's ``writes`` by table, and ``bq_insert_failed_tables`` lists the table
    that caused the run to fail. Debug runs and runs that did not request a compact reply also
    include per-country statistics and the output of :func:`build_debug_sections`.
    """
    breakdown = (
        orders_daily_agg(sales, marketplaces)
        .filter(is_country_row())
        .groupBy("run_id")
        .agg(
            _collect_country_map("country_code", "orders_count", "units_sold").alias(
                "breakdown"
            ),
            F.sum("orders_count").alias("breakdown_orders_count_sum"),
        )
    )
    country_stats = (
        item_stats_by_country(
            replace(sales, runs=sales.runs.filter(is_debug_requested())), marketplaces
        )
        .withColumn("api_status", F.col("http_status"))
        .groupBy("run_id")
        .agg(
            _collect_country_map("country", *COUNTRY_STATISTICS).alias(
                "order_items_by_country"
            )
        )
    )
    time_zone = marketplaces.time_zone()
    time_window = F.struct(
        time_zone.alias("time_zone"),
        iso_utc(day_start("snapshot_date", time_zone)).alias("start_utc"),
        iso_utc(day_end("snapshot_date", time_zone)).alias("end_utc"),
    )
    debug_sections = build_debug_sections(sales, api_responses).drop(
        "parsed_orders_len"
    )
    debug_details = F.struct(
        *["parsed_orders_len", "breakdown_orders_count_sum", "order_items_by_country"],
        *[
            "parsed_status_breakdown",
            "list_orders",
            "list_orders_by_country",
            "order_items_sample",
        ],
        F.expr(
            "struct(parsed_orders_len AS total_orders, by_marketplace_id) AS agg_pre"
        ),
    )
    writes = F.struct(
        "dry", *[F.col("writes")[name].alias(name) for name in SALES_TABLES]
    )
    failed_tables = F.when(F.col("stage") == "bq_insert", F.lit([STRICT_TABLE]))
    reply = F.struct(
        *["run_id", "scope", "snapshot_date", "ok", "status", "stage", "error"],
        *[
            *SUMMARY_COUNT_COLUMNS,
            "asin_stats_count",
            "orders_raw_total",
            "orders_canceled_total",
        ],
        "breakdown",
        writes.alias("bq"),
        failed_tables.alias("bq_insert_failed_tables"),
        time_window.alias("time_window"),
        F.when(is_debug_requested(), debug_details).alias("debug"),
    )
    run_metrics = (
        with_asin_row_count(statuses, sales)
        .join(breakdown, "run_id", "left")
        .join(country_stats, "run_id", "left")
    )
    # Join the debug sections in a separate stage so that no task holds every join's sort buffers.
    return lookup(run_metrics, debug_sections, ["run_id"], "left").select(
        *statuses.columns,
        F.to_json(reply, {"ignoreNullFields": "false"}).alias("reply"),
    )


def verify_replies(calls: DataFrame) -> DataFrame:
    """Validate each ``reply`` against the call's ``dry``, ``debug_items`` and ``compact_reply``.

    Adds the ``verdict``, the sorted ``failed_assertions``, and the status, stage and run id
    parsed from the reply. Assertions apply only to replies that report success.
    """
    status = field("document", "$.status", "string")
    is_numeric_status = F.to_json(field("document", "$.status")).rlike(
        r'\A(-?[0-9]+|"[0-9]+")\z'
    )
    is_error_status = is_numeric_status & ~status.rlike(r"\A0*200\z")
    is_ok = F.to_json(field("document", "$.ok")).eqNullSafe("true")
    rejection_reason = (
        F.when(~non_empty("reply"), "EMPTY_BODY")
        .when(F.isnull("document"), "JSON_DECODE_FAILED")
        .when(~is_ok | is_error_status, "RESPONSE_NOT_OK")
    )
    failed_assertions = F.when(F.isnull("refusal"), _failed_assertions()).otherwise(
        F.array()
    )
    assertion_result = F.when(
        F.size("failed_assertions") > 0, "ASSERTION_FAILED"
    ).otherwise("OK")
    return (
        with_parsed_object(calls, "document", "reply")
        .withColumns(
            {
                "refusal": rejection_reason,
                "statistics": members("document", "$.debug.order_items_by_country"),
            }
        )
        .withColumn("failed_assertions", failed_assertions)
        .select(
            *calls.columns,
            F.coalesce("refusal", assertion_result).alias("verdict"),
            "failed_assertions",
            status.alias("response_status"),
            field("document", "$.stage", "string").alias("response_stage"),
            field("document", "$.run_id", "string").alias("response_run_id"),
        )
    )


def _failed_assertions() -> Column:
    def get_count(name: str) -> Column:
        return field("document", f"$.{name}", "bigint")

    def has_missing_fields(_: Column, entry: Column) -> Column:
        missing_fields = F.array_except(F.lit(COUNTRY_STATISTICS), object_keys(entry))
        return is_debug_requested() & (F.size(missing_fields) > 0)

    def add_units(acc: Column, entry: Column) -> Column:
        return acc + or_zero(field(entry, "$.items_after_filter", "bigint"))

    country_units = F.aggregate(
        F.map_values("statistics"), F.lit(0).cast("bigint"), add_units
    )
    missing_items = (get_count("orders_count") > 0) & (
        or_zero(get_count("items_rows_count")) <= 0
    )
    violations = {
        "debug_order_items_by_country_present": is_debug_requested()
        & F.isnull("statistics"),
        "units_sold_matches_items_after_filter": country_units
        != get_count("units_sold"),
        "items_rows_count_non_zero": ~F.col("dry") & missing_items,
    }
    run_failures = F.array(
        *[F.when(condition, name) for name, condition in violations.items()]
    )
    country_failures = F.transform(
        F.map_keys(F.map_filter("statistics", has_missing_fields)),
        lambda country: F.concat(F.lit("debug_fields_"), country),
    )
    return F.sort_array(
        F.concat(F.array_compact(run_failures), F.coalesce(country_failures, F.array()))
    )


def _collect_country_map(country_col: str, *metric_cols: str) -> Column:
    """Aggregate metrics into a map keyed by country. It stays small, as a scope has few countries."""
    entry = F.struct(country_col, F.struct("marketplace_id", *metric_cols))
    return F.map_from_entries(F.sort_array(F.collect_list(entry)))
