"""Joins and window operations that preserve parallelism on skewed data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketledger.functions.numbers import or_zero

_REPEAT_CHUNK_SIZE = 10_000


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to a lookup table with few rows per key.

    Adaptive query execution splits a skewed partition only if both sides read directly from a
    shuffle, which a table just grouped by the join key does not. A no-op expression on one key
    column hides that partitioning. Spark may still broadcast the table based on its size.
    """
    join_key = on[0]
    return rows.join(
        table.withColumn(join_key, F.greatest(join_key, join_key)), list(on), how
    )


def repeat_rows(rows: DataFrame, repeat_count: Column) -> DataFrame:
    """Repeat each row ``repeat_count`` times, splitting large counts across multiple tasks."""
    with_counts = rows.withColumn("_times", repeat_count)
    remainder = F.col("_times") % _REPEAT_CHUNK_SIZE
    num_chunks = F.expr(f"_times DIV {_REPEAT_CHUNK_SIZE}")

    def replicate(df: DataFrame, count: Column) -> DataFrame:
        return df.filter(count > 0).withColumn(
            "_number", F.explode(F.sequence(F.lit(1), count))
        )

    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    chunks = replicate(with_counts, num_chunks).repartition(num_partitions, "_number")
    repeated = replicate(with_counts, remainder).union(
        replicate(chunks, F.lit(_REPEAT_CHUNK_SIZE))
    )
    return repeated.drop("_times", "_number")


def with_exclusive_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    block_col: str,
    order_cols: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running total, excluding the current row, under each name in ``measures``.

    ``block_col`` splits each group into blocks and must be non-decreasing along ``order_cols``.
    Rows are summed within each block, so the group-level window processes only one subtotal
    per block. ``rows`` is read twice.
    """

    def preceding_window(
        partition_cols: Sequence[str], *sort_cols: Column | str
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    block_key = [*group_cols, block_col]
    subtotals = rows.groupBy(*block_key).agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    offsets = subtotals.withColumns(
        {
            name: or_zero(F.sum(name).over(preceding_window(group_cols, block_col)))
            for name in measures
        }
    )
    return rows.join(offsets, block_key).withColumns(
        {
            name: F.col(name)
            + or_zero(F.sum(measure).over(preceding_window(block_key, *order_cols)))
            for name, measure in measures.items()
        }
    )


def with_previous_row(
    rows: DataFrame,
    group_cols: Sequence[str],
    block_col: str,
    order_cols: Sequence[str],
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous``, a struct of ``order_cols`` and ``value_cols`` from the group's previous row.

    It is null for a group's first row. Computed in blocks, like :func:`with_exclusive_running_totals`.
    """
    block_key = [*group_cols, block_col]
    current_row = F.struct(*order_cols, *value_cols)
    previous_block_end = F.lag("previous").over(
        Window.partitionBy(*group_cols).orderBy(block_col)
    )
    previous_row = F.lag(current_row).over(
        Window.partitionBy(*block_key).orderBy(*order_cols)
    )
    block_ends = rows.groupBy(*block_key).agg(F.max(current_row).alias("previous"))
    joined = rows.join(block_ends.withColumn("previous", previous_block_end), block_key)
    return joined.withColumn("previous", F.coalesce(previous_row, "previous"))
