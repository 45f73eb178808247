"""Validate incoming rows against a target table's schema to handle schema drift.

A *strict* append rejects rows with fields that are not in the table. A lenient append drops and
reports those fields. Both modes reject values that are invalid for their column type, and a bad
row never blocks the others. Only rejected rows have a ``reject_reason``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from marketledger.functions.json_values import field, with_parsed_object
from marketledger.functions.scopes import ALL, TOTAL_COUNTRY
from marketledger.operators.run_status import STATUS_INSERT_FAILED, STATUS_OK
from marketledger.operators.versions import get_top_n_per_key
from marketledger.sources.tables import required_columns

# Without these fields, a queued row could not be looked up or superseded later.
REQUIRED_FIELDS = ("run_id", "scope", "snapshot_date", "ingested_at")

MAX_REPORTED_ERRORS = 3

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


@dataclass(frozen=True)
class SchemaValidationResult:
    """The accepted rows, rejected rows and dropped columns from schema validation.

    ``rejected`` is None if no row-level checks were needed.
    """

    accepted: DataFrame
    rejected: DataFrame | None
    dropped_columns: list[str]


def enforce_schema(
    df: DataFrame, schema: StructType, strict: bool
) -> SchemaValidationResult:
    """Conform typed rows to a table's schema, skipping row-level checks if none could fail."""
    unknown_cols = sorted(set(df.columns) - set(schema.names))
    reasons, casts = [], {}
    if strict and unknown_cols:
        reasons.append(F.lit(f"no such field: {', '.join(unknown_cols)}"))
    for name in required_columns(schema):
        is_missing = F.isnull(name) if name in df.columns else F.lit(True)
        reasons.append(F.when(is_missing, f"{name} is required"))
    for column in df.schema:
        if (
            column.name in unknown_cols
            or column.dataType == schema[column.name].dataType
        ):
            continue
        value = F.col(column.name)
        casts[column.name] = value.try_cast(schema[column.name].dataType)
        is_lossless = casts[column.name].try_cast(column.dataType).eqNullSafe(value)
        reasons.append(F.when(~is_lossless, _type_error_message(schema[column.name])))

    dropped = [] if strict else unknown_cols
    if not reasons:
        return SchemaValidationResult(df.drop(*unknown_cols), None, dropped)
    validated_df = df.withColumn("reject_reason", F.coalesce(*reasons))
    accepted_df = validated_df.filter("reject_reason IS NULL").withColumns(casts)
    rejected_df = validated_df.filter("reject_reason IS NOT NULL")
    return SchemaValidationResult(
        accepted_df.drop("reject_reason", *unknown_cols), rejected_df, dropped
    )


def validate_queue(queue_df: DataFrame, schema: StructType, strict: bool) -> DataFrame:
    """Deduplicate queued rows by ``row_id`` and validate ``row_json`` against a table's schema.

    Adds ``row`` (a struct of the table's columns), ``unknown_fields`` and ``reject_reason``.
    ``seller_id`` comes from the queue; JSON keys must match the other column names exactly.
    """
    payload = F.col("given")
    fields = [column for column in schema if column.name != "seller_id"]
    values = {
        column.name: _cast_json_value(payload[column.name], column.dataType)
        for column in fields
    }
    row = F.struct(
        *[values.get(name, F.col("seller_id")).alias(name) for name in schema.names]
    )
    unknown_fields = F.sort_array(
        F.array_except(F.map_keys(payload), F.lit(schema.names))
    )

    reason = F.when(payload.isNull(), "the row is not a JSON object")
    if strict:
        error_message = F.concat(
            F.lit("no such field: "), F.array_join("unknown_fields", ", ")
        )
        reason = reason.when(F.size("unknown_fields") > 0, error_message)
    for column in fields:
        value = payload[column.name]
        is_null = F.col("row")[column.name].isNull()
        reason = reason.when(
            is_null & value.isNotNull() & ~F.is_variant_null(value),
            _type_error_message(column),
        )
        if column.name in REQUIRED_FIELDS:
            reason = reason.when(is_null, f"{column.name} is required")

    deduplicated_df = queue_df.dropDuplicates(["row_id"])
    return (
        with_parsed_object(deduplicated_df, "given", "row_json", "map<string, variant>")
        .withColumns(
            {"row": row, "unknown_fields": F.coalesce(unknown_fields, F.array())}
        )
        .withColumn("reject_reason", reason)
        .drop("given")
    )


def build_lenient_report(validated_df: DataFrame) -> DataFrame:
    """Report inserted and rejected counts, rejected row indexes and dropped fields per run."""
    unknown_fields_df = validated_df.select(
        "run_id", F.explode("unknown_fields").alias("field")
    )
    return (
        validated_df.unionByName(unknown_fields_df, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            *_insert_count_aggregates(),
            F.sort_array(F.collect_set("field")).alias("dropped_fields"),
        )
    )


def build_strict_report(validated_df: DataFrame) -> DataFrame:
    """Report counts, status and whether the EU total was rejected for each run of country rows."""
    is_rejected = F.isnotnull("reject_reason")
    is_total = (F.col("row.country_code") == TOTAL_COUNTRY) & (
        F.col("row.marketplace_id") == ALL
    )
    return validated_df.groupBy("run_id").agg(
        *_insert_count_aggregates(),
        (F.count_if(is_rejected & is_total) > 0).alias("eu_all_failed"),
        F.when(F.bool_or(is_rejected), STATUS_INSERT_FAILED)
        .otherwise(STATUS_OK)
        .alias("status"),
    )


def first_errors(validated_df: DataFrame) -> DataFrame:
    """Return the indexes and reasons of the first three rejected rows for each run that has any."""
    rejected_df = validated_df.filter("reject_reason IS NOT NULL")
    sample_df = get_top_n_per_key(
        rejected_df, ["run_id"], ["row_index", "row_id"], MAX_REPORTED_ERRORS
    )
    errors = F.sort_array(F.collect_list(F.struct("row_index", "reject_reason")))
    return sample_df.groupBy("run_id").agg(errors.alias("first_errors"))


def _insert_count_aggregates() -> list[Column]:
    is_rejected = F.isnotnull("reject_reason")
    return [
        F.count_if(~is_rejected & F.isnotnull("row")).alias("inserted"),
        F.count_if(is_rejected).alias("failed"),
        F.sort_array(F.collect_list(F.when(is_rejected, F.col("row_index")))).alias(
            "failed_indexes"
        ),
    ]


def _cast_json_value(value: Column, data_type: DataType) -> Column:
    """Cast a JSON value to ``data_type``, returning null if its format is invalid for that type."""
    variant_type = F.schema_of_variant(value)
    text = field(value, "$", "string")

    def is_string_matching(pattern: str) -> Column:
        return (variant_type == "STRING") & text.rlike(rf"\A{pattern}\z")

    if isinstance(data_type, StringType):
        is_valid = variant_type == "STRING"
    elif isinstance(data_type, IntegralType):
        is_valid = (variant_type == "BIGINT") | is_string_matching("[+-]?[0-9]+")
    elif isinstance(data_type, DateType):
        is_valid = is_string_matching(_DATE_PATTERN)
    elif isinstance(data_type, TimestampType):
        is_valid = is_string_matching(_DATE_PATTERN + "T[0-9]{2}:[0-9]{2}:[0-9]{2}Z")
    else:
        return field(value, "$", data_type.simpleString())
    return F.when(is_valid, text.try_cast(data_type))


def _type_error_message(column: StructField) -> str:
    return f"{column.name} is not a valid {column.dataType.simpleString()}"
