"""Audit raw API responses: normalize payloads, report errors and profile fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketledger.functions.http import (
    error_message,
    is_denied,
    is_retryable,
    is_success,
)
from marketledger.functions.json_values import json_type, object_keys
from marketledger.functions.numbers import or_zero
from marketledger.functions.text import preview
from marketledger.operators.paging import PAGINATION_KEY
from marketledger.operators.skew import lookup
from marketledger.session import checkpoint
from marketledger.sources.responses import (
    RECORD_FIELD_BY_ENDPOINT,
    decode,
    drop_copies,
    next_token,
    records,
)
from marketledger.sources.schemas import RESPONSE_KEY

# Maximum number of body or token characters shown in diagnostics.
COMPACT_PREVIEW_LENGTH = 2_000
FULL_PREVIEW_LENGTH = 200_000
TOKEN_PREVIEW_LENGTH = 60


def normalize_responses(api_responses: DataFrame) -> DataFrame:
    """Normalize responses to one schema: success flag, unwrapped payload, its keys and a preview.

    Failed responses get an empty payload, and a body preview only if access was denied. A
    successful body that is not a JSON object is passed through unchanged.
    """
    ok = is_success("http_status")
    unwrapped = F.when(F.col("wrap_depth") > 0, F.to_json("payload")).otherwise(
        F.col("body")
    )
    payload = F.when(ok, unwrapped).otherwise("{}")
    body_preview = F.when(
        ok | is_denied("http_status"), preview("body", COMPACT_PREVIEW_LENGTH)
    )
    return decode(drop_copies(api_responses)).select(
        *RESPONSE_KEY,
        or_zero("http_status").alias("status"),
        ok.alias("ok"),
        or_zero("wrap_depth").alias("wrap_depth"),
        payload.alias("payload"),
        object_keys("payload").alias("payload_keys"),
        body_preview.alias("body_preview"),
    )


def extract_response_errors(api_responses: DataFrame) -> DataFrame:
    """Return a readable error message and a retryable flag for each failed response."""
    return drop_copies(
        api_responses.filter(~is_success("http_status")).select(
            *RESPONSE_KEY,
            or_zero("http_status").alias("status"),
            error_message("http_status", "body").alias("error"),
            is_retryable("http_status").alias("retryable"),
        )
    )


def compute_order_page_stats(runs: DataFrame, api_responses: DataFrame) -> DataFrame:
    """Return status, order count, token, keys and body of the runs' listing and per-country pages."""
    listings = api_responses.filter(
        F.col("endpoint").isin("orders", "orders_by_country")
    )
    last_pages = listings.groupBy(*PAGINATION_KEY).agg(
        F.max("page_no").alias("last_page")
    )
    request_metadata = last_pages.join(runs.select("run_id", "compact_reply"), "run_id")

    body = F.when(
        is_success("http_status"), preview("body", FULL_PREVIEW_LENGTH)
    ).otherwise("{}")
    pages = decode(listings).select(
        *RESPONSE_KEY,
        or_zero("http_status").alias("status_code"),
        "request_id",
        F.size(records("orders", "struct<>")).cast("bigint").alias("orders_in_batch"),
        (next_token() != "").alias("has_next_token"),
        preview(next_token(), TOKEN_PREVIEW_LENGTH).alias("next_token"),
        object_keys("payload").alias("payload_keys"),
        body.alias("body_text"),
    )
    preview_length = F.when(F.col("compact_reply"), COMPACT_PREVIEW_LENGTH).otherwise(
        FULL_PREVIEW_LENGTH
    )
    page_stats = lookup(pages, request_metadata, PAGINATION_KEY).withColumns(
        {
            "body_text": preview("body_text", preview_length),
            "is_last_page": F.col("page_no") == F.col("last_page"),
        }
    )
    return drop_copies(page_stats.drop("last_page", "compact_reply"))


def profile_fields(api_responses: DataFrame) -> DataFrame:
    """Profile the fields of API records by day: JSON types, record counts and first-seen dates.

    Each record is first reduced to its schema (``shape``), a list of field names and types. There
    are few distinct schemas, so records are counted per schema before the fields are exploded.
    """
    page_records = F.coalesce(
        *[
            F.when(
                F.col("endpoint") == endpoint, records(endpoint, "map<string, variant>")
            )
            for endpoint in RECORD_FIELD_BY_ENDPOINT
        ]
    )
    record_schemas = F.transform(
        page_records,
        lambda record: F.map_entries(
            F.transform_values(record, lambda _, value: json_type(value))
        ),
    )
    pages = decode(
        api_responses.filter(F.col("endpoint").isin(*RECORD_FIELD_BY_ENDPOINT))
    )
    day_key = ["endpoint", "snapshot_date"]
    schema_counts = checkpoint(
        drop_copies(
            pages.select(*RESPONSE_KEY, "snapshot_date", record_schemas.alias("shapes"))
        )
        .select(*day_key, F.explode("shapes").alias("shape"))
        .groupBy(*day_key, "shape")
        .count()
    )
    field_key = ["field_name", "json_type"]
    field_counts = (
        schema_counts.select(*day_key, "count", F.inline("shape").alias(*field_key))
        .groupBy(*day_key, *field_key)
        .agg(F.sum("count").alias("records"))
    )
    totals = schema_counts.groupBy(*day_key).agg(F.sum("count").alias("records_total"))
    first_seen = F.min("snapshot_date").over(Window.partitionBy("endpoint", *field_key))
    return lookup(field_counts, totals, day_key).withColumn("first_seen", first_seen)


def compute_error_rates(api_responses: DataFrame) -> DataFrame:
    """Compute error metrics per scope and endpoint over one-hour windows sliding every 15 minutes.

    Supports batch and streaming input. Duplicates share the same ``landed_at``, and including it
    in the deduplication key lets a watermarked stream evict old state.
    """
    sliding_window = F.window("landed_at", "1 hour", "15 minutes")
    counts = (
        api_responses.dropDuplicates([*RESPONSE_KEY, "landed_at"])
        .groupBy(sliding_window, "scope", "endpoint")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(~is_success("http_status")).alias("failed"),
            F.count_if(is_retryable("http_status")).alias("retryable"),
            F.count_if(is_denied("http_status")).alias("denied"),
        )
    )
    return counts.selectExpr(
        "window.start AS window_start",
        "* EXCEPT (window)",
        "failed / responses AS failure_rate",
    )
