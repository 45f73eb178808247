"""Builders for small test corpora. All words, texts and pages are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.results import make_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()

# Column names that the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "bitmap block component content copies digest doc extras host kept key label length node "
    "origin pairs panel path result row rule score similarity size sketch start survives target "
    "text_hash wanted weight words"
).split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, count: int = 60) -> str:
    return " ".join(words(seed, count))


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    rng, tokens = random.Random(seed), text.split()
    for pos in rng.sample(range(len(tokens)), num_edits):
        tokens[pos] = f"new{seed}x{pos}"
    return " ".join(tokens)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("other")))


def documents(
    spark: SparkSession, values, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame from tuples or auto-numbered texts, and add ``CONFLICTING_COLUMNS``."""
    records = [
        value if isinstance(value, tuple) else (n, value)
        for n, value in enumerate(values)
    ]
    return with_conflicting_columns(make_df(spark, records, schema))


def labels(spark: SparkSession, values) -> DataFrame:
    return make_df(spark, values, "doc_id long, label int")
