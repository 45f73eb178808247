"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from datetime import UTC, datetime
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# JSON string columns, whose formatting is ignored in comparisons.
JSON_COLUMNS = {"raw_json_str", "payload"}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def make_df(
    spark: SparkSession, values: Iterable, schema: str = "x string"
) -> DataFrame:
    """Create a DataFrame with one row per value. Pass tuples for a multi-column schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        dict(zip(arrow_schema.names, v if isinstance(v, tuple) else [v]))
        for v in values
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def evaluate(df: DataFrame, expression: Column) -> list:
    """Evaluate an expression and return its values in row order."""
    return [row[0] for row in df.select(expression).collect()]


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as deterministically sorted tuples, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    elif columns:
        result = result.select(columns)
    values = [
        [_to_utc(value) for value in column.to_pylist()] for column in result.columns
    ]
    return sorted(zip(*values), key=_sort_key)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and float rounding error."""
    tables = [
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    actual_rows, expected_rows = (rows(_with_canonical_json(table)) for table in tables)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _with_canonical_json(table: pa.Table) -> pa.Table:
    for name in JSON_COLUMNS.intersection(table.column_names):
        texts = pa.array(
            [_canonicalize_json(text) for text in table[name].to_pylist()], pa.string()
        )
        table = table.set_column(table.column_names.index(name), name, texts)
    return table


def _canonicalize_json(text: str | None) -> str | None:
    """Normalize JSON by sorting keys and encoding numbers by exact value, so 2.0 equals 2."""
    try:
        value = json.loads(text, parse_float=Fraction, parse_int=Fraction)
        return json.dumps(value, sort_keys=True, default=repr)
    except (TypeError, ValueError):
        return text


def _to_utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> list:
    def to_sortable(value):
        if isinstance(value, float):
            return round(value, 6)
        return repr(value) if isinstance(value, list | dict) else value

    return [(value is not None, to_sortable(value)) for value in row]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return type(one) is type(other) and one == other
