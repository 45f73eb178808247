"""Weighted SimHash and block-based Hamming search, using only DataFrame functions.

Each fingerprint bit is the weighted majority vote of that bit across the feature hashes (Charikar,
2002). The expected fraction of differing bits between two feature sets is their angle divided by
pi. Sets that are 50% similar differ in a quarter of the bits and unrelated sets differ in half, so
several hundred bits are needed to distinguish the two cases.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of longs in a fingerprint array.
LANES = 8
BITS = 64 * LANES

_MAJORITY_VOTE_SQL = " | ".join(
    f"if(2 * sum(weight * getbit(hash, {bit})) > sum(weight), shiftleft(1L, {bit}), 0L)"
    for bit in range(64)
)


def compute_fingerprints(features: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute one ``simhash`` per ``key`` from the ``feature`` and ``weight`` columns.

    Feature sets may be of any size. Duplicate rows within a set are counted once.
    """
    return (
        # Repartition by key first to avoid shuffling hundreds of partial aggregates per set.
        features.select(*key, "feature", "weight")
        .repartition(*key)
        .distinct()
        .withColumn("lane", F.explode(F.lit(list(range(LANES)))))
        .withColumn("hash", F.xxhash64("lane", "feature"))
        .groupBy(*key, "lane")
        .agg(F.expr(_MAJORITY_VOTE_SQL).alias("bits"))
        .groupBy(*key)
        .agg(
            F.sort_array(F.collect_list(F.struct("lane", "bits"))).bits.alias("simhash")
        )
    )


def block_keys(simhash_col: str, radius: int) -> Column:
    """Split a fingerprint into blocks and hash each with its index to form blocking keys.

    There are more blocks than ``radius``, so any two fingerprints within that Hamming distance
    share a key (multi-index hashing: Norouzi, Punjani and Fleet, 2012).
    """
    blocks_per_lane = radius // LANES + 1
    boundaries = [64 * block // blocks_per_lane for block in range(blocks_per_lane + 1)]
    blocks = [
        f"shiftrightunsigned(shiftleft({simhash_col}[{lane}], {start}), {64 - end + start})"
        for lane in range(LANES)
        for start, end in pairwise(boundaries)
    ]
    keys = [f"xxhash64({index}, {block})" for index, block in enumerate(blocks)]
    return F.expr(f"array({', '.join(keys)})")


def distance(left: str, right: str) -> Column:
    """Return the Hamming distance between two fingerprint columns."""
    return F.expr(
        " + ".join(f"bit_count({left}[{n}] ^ {right}[{n}])" for n in range(LANES))
    )
