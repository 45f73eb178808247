"""Version selection for append-only tables, where every rerun appends a new version."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketledger.operators.skew import lookup


def get_top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows per key, numbered from 1 in ``rank_column``.

    Spark applies the limit in each map task before the shuffle (``WindowGroupLimit``), so a
    skewed key never sends all of its rows to a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).filter(F.col(rank_column) <= limit)


def newest_row(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version``."""
    return get_top_n_per_key(
        rows, key, [F.desc(name) for name in version], 1, "_age"
    ).drop("_age")


def newest_batch(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return all rows with the highest ``version`` per key, including ties and duplicates.

    A batch can be arbitrarily large, so its rows are never ranked in a window. The latest
    versions are computed from the key and version columns alone, then used to filter the rows.
    """
    return _filter_by_version(rows, key, version, F.desc, "left_semi")


def get_older_batches(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return all rows that are not in their key's :func:`newest_batch`."""
    return _filter_by_version(rows, key, version, F.desc, "left_anti")


def get_oldest_batch(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return all rows with the lowest ``version`` per key."""
    return _filter_by_version(rows, key, version, F.asc, "left_semi")


def _filter_by_version(
    rows: DataFrame,
    key: Sequence[str],
    version: Sequence[str],
    sort_order: Callable[[str], Column],
    join_type: str,
) -> DataFrame:
    versions = rows.select(*key, *version).distinct()
    selected_versions = get_top_n_per_key(
        versions, key, [sort_order(name) for name in version], 1
    )
    return lookup(rows, selected_versions, versions.columns, join_type).select(
        *rows.columns
    )
