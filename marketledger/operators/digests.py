"""Hash digests for comparing groups of rows without shuffling the rows themselves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def multiset_digest(columns: Sequence[str]) -> Column:
    """Aggregate a group into its row count and two sums of independent 64-bit row hashes.

    Sums are order-independent and are partially aggregated before the shuffle. Unlike with XOR,
    duplicate rows do not cancel out. Equal groups always produce equal digests.
    """
    # Spark's hash skips nulls, so include a null indicator for each column.
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), F.col(name))]
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(19, 0)")).alias(seed)
        for seed in ("first", "second")
    ]
    return F.struct(F.count("*").alias("rows"), *hash_sums)
