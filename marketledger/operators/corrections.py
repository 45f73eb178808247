"""Compute signed corrections that reconcile earlier postings with current amounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.functions.numbers import total


def delta_of(amount: str) -> str:
    """Return the delta column name for an amount column."""
    return f"{amount}_delta"


def compute_corrections(
    current: DataFrame, posted: DataFrame, key: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Return one row per key whose ``current`` amounts differ from its summed ``posted`` deltas.

    Each row has the current ``run_id``, the current amounts, and the deltas still to be posted.
    Keys missing from ``current`` are reversed to 0 with a null ``run_id``. Null amounts are
    treated as 0, and key matching is null-safe.

    Both inputs are partially aggregated before a single shuffle, so hot keys do not cause skew.
    """
    deltas = [delta_of(amount) for amount in amounts]
    combined = current.select(*key, "run_id", *amounts).unionByName(
        posted.select(*key, *deltas), allowMissingColumns=True
    )
    corrections = combined.groupBy(*key).agg(
        F.max("run_id").alias("run_id"),
        *[total(amount).alias(amount) for amount in amounts],
        *[
            (total(amount) - total(delta)).alias(delta)
            for amount, delta in zip(amounts, deltas)
        ],
    )
    return corrections.filter(" OR ".join(f"{delta} != 0" for delta in deltas))
