"""Helpers for parsing loosely typed JSON with Spark's variant type.

Each string is parsed once into a variant, and fields are then cast to explicit types. Unlike
``from_json``, this distinguishes a missing key from null and the number 2.5 from the string "2.5".
When serialized back to JSON, a variant has sorted keys and exact decimals of up to 38 digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.functions.reuse import built_once
from marketledger.functions.text import or_empty

# Spark's parser allows 1,000 nesting levels; the wrapper that detects trailing text uses one.
MAX_DEPTH = 999

_WRAPPER_COLUMN = "_box"
_END_SENTINEL = "end of the parsed text"
_COMMON_PAYLOAD_DEPTHS = 3


def field(value: Column | str, path: str, data_type: str = "variant") -> Column:
    """Return the value at a JSON path as ``data_type``, or null if missing or the cast fails."""
    return F.try_variant_get(value, path, data_type)


def has_field(value: Column | str, path: str) -> Column:
    """Check whether a JSON path exists, even if its value is null."""
    return field(value, path).isNotNull()


def is_object(value: Column | str, path: str = "$") -> Column:
    """Check whether the value at a JSON path is an object."""
    return field(value, path, "struct<>").isNotNull()


def members(value: Column | str, path: str = "$") -> Column:
    """Return a JSON object as a map of keys to variants, or null for non-objects."""
    return field(value, path, "map<string, variant>")


def object_keys(value: Column | str) -> Column:
    """Return the sorted top-level keys of a JSON object, or an empty array for non-objects."""
    keys = F.map_keys(field(value, "$", "map<string, struct<>>"))
    return F.coalesce(F.sort_array(keys), F.array())


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, object, array or null."""
    schema = F.schema_of_variant(value)
    return (
        F.when(schema == "STRING", "string")
        .when(is_object(value), "object")
        .when(schema == "BOOLEAN", "boolean")
        .when(F.is_variant_null(value), "null")
        .when(schema.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def quantity(value: Column) -> Column:
    """Parse an API quantity as a bigint.

    Fractions are truncated and integer strings are parsed. Missing, null and empty values become
    0. Any other string becomes null, including padded strings that Spark's cast would accept.
    """
    text = or_empty(field(value, "$", "string"))
    return F.when(text == "", 0).when(
        text.rlike(r"\A[-+.\w]+\z"), field(value, "$", "bigint")
    )


def is_object_text(text: Column | str) -> Column:
    """Check whether the entire string is a single JSON object."""
    return F.exists(F.array(_box(text)), _contains_single_object)


def with_parsed_object(
    df: DataFrame, col_name: str, text: Column | str, data_type: str = "variant"
) -> DataFrame:
    """Add a column with ``text`` parsed as ``data_type``, or null if not a single JSON object."""
    value = F.when(_is_wrapper_valid(), field(_WRAPPER_COLUMN, "$[0]", data_type))
    return _with_column_evaluated_once(
        _with_column_evaluated_once(df, _WRAPPER_COLUMN, _box(text)), col_name, value
    ).drop(_WRAPPER_COLUMN)


def with_payload(df: DataFrame, text: Column | str) -> DataFrame:
    """Parse ``text`` and recursively unwrap nested ``payload`` objects.

    Adds ``usable`` (whether the entire string is a single JSON object) and, for usable rows,
    ``payload`` (the innermost object) and ``wrap_depth`` (the number of levels unwrapped).
    """
    return (
        _with_column_evaluated_once(df, _WRAPPER_COLUMN, _box(text))
        .withColumn("usable", _is_wrapper_valid())
        .withColumn("_unwrapped", F.when(F.col("usable"), _unwrapped()))
        .selectExpr(f"* EXCEPT ({_WRAPPER_COLUMN}, _unwrapped)", "_unwrapped.*")
    )


def with_members(text: Column | str, updates: dict[str, Column]) -> Column:
    """Merge ``updates`` into a JSON object string, overwriting existing keys."""
    new_members = F.to_variant_object(
        F.struct(*[value.alias(key) for key, value in updates.items()])
    )
    unchanged_members = F.map_filter(
        members(F.parse_json(text)), lambda key, _: ~key.isin(*updates)
    )
    return F.to_json(F.map_concat(unchanged_members, members(new_members)))


def exceeds_max_depth(text: Column | str) -> Column:
    """Check whether nesting exceeds ``MAX_DEPTH``, beyond which even valid JSON fails to parse."""

    def update_depth(depth: Column, bracket: Column) -> Column:
        delta = F.when(bracket.isin("{", "["), 1).otherwise(-1)
        return F.when(depth > MAX_DEPTH, depth).otherwise(depth + delta)

    without_escapes = F.regexp_replace(text, r"\\.", "")
    brackets = F.regexp_replace(without_escapes, r'"[^"]*"?|[^"{}\[\]]+', "")
    return (
        F.coalesce(F.aggregate(F.split(brackets, ""), F.lit(0), update_depth), F.lit(0))
        > MAX_DEPTH
    )


def _box(text: Column | str) -> Column:
    # Spark's parser ignores anything after the first value. To detect trailing text, wrap the
    # input in an array with a sentinel, which must then be parsed as the second element.
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))


def _contains_single_object(box: Column) -> Column:
    return is_object(box, "$[0]") & field(box, "$[1]", "string").eqNullSafe(
        _END_SENTINEL
    )


@built_once
def _is_wrapper_valid() -> Column:
    return _contains_single_object(F.col(_WRAPPER_COLUMN))


def _with_column_evaluated_once(
    df: DataFrame, col_name: str, expr: Column
) -> DataFrame:
    # With a plain withColumn, Catalyst inlines the expression into every downstream filter that
    # references it, re-parsing the JSON each time. It never inlines through a generator.
    # The value must be projected first, because only projections update the size estimate: dropping
    # a variant that was never counted makes the DataFrame look small enough to broadcast. Using an
    # outer generator prevents Catalyst from inferring a filter on the column.
    return df.withColumn(col_name, F.array(expr)).withColumn(
        col_name, F.explode_outer(col_name)
    )


@built_once
def _unwrapped() -> Column:
    def build_payload_struct(payload: Column, depth: Column) -> Column:
        return F.struct(payload.alias("payload"), depth.alias("wrap_depth"))

    def unwrap_once(acc: Column, _: Column) -> Column:
        inner = build_payload_struct(
            field(acc.payload, "$.payload"), acc.wrap_depth + 1
        )
        return F.when(is_object(acc.payload, "$.payload"), inner).otherwise(acc)

    def extract_at_depth(depth: int) -> Column:
        return build_payload_struct(
            field(_WRAPPER_COLUMN, "$[0]" + ".payload" * depth), F.lit(depth)
        )

    # Each unwrap copies the object, so common depths are accessed directly by path.
    deep_struct = extract_at_depth(_COMMON_PAYLOAD_DEPTHS)
    max_iterations = F.regexp_count(F.to_json(deep_struct.payload), F.lit('"payload"'))
    result = F.aggregate(
        F.array_repeat(F.lit(0), max_iterations), deep_struct, unwrap_once
    )
    for depth in reversed(range(_COMMON_PAYLOAD_DEPTHS)):
        has_nested_payload = is_object(
            _WRAPPER_COLUMN, "$[0]" + ".payload" * (depth + 1)
        )
        result = F.when(has_nested_payload, result).otherwise(extract_at_depth(depth))
    return result
