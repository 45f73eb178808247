"""Find exact duplicates by progressive refinement: length, prefix hash, then full hash.

Each step processes only the candidate groups left by the previous one. No text is ever shuffled:
the first scan yields two numbers per document, and the second computes a full hash only for the
remaining candidates. Groups are partially aggregated before the shuffle, so a heavily duplicated
text does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.llm.documents import flag_possible_members, text_or_empty
from marketledger.operators.skew import lookup
from marketledger.session import materialize


def find_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = 256, extras: Sequence[Column] = ()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``extras`` for each row.

    Texts are compared by their bytes, and a null text equals the empty string. The largest id in
    each group is kept. Duplicate rows each count towards ``group_size`` and get the same result.
    A null id is kept only if its group has no other id. Empty input gives an empty result, and
    columns other than ``doc_id`` and ``text`` are used only by ``extras``. Texts of any length
    are distinct if they differ in any byte.
    """
    content = text_or_empty().cast("binary")
    keyed_docs = docs.select(
        "doc_id",
        content.alias("content"),
        F.octet_length(text_or_empty()).alias("length"),
        F.xxhash64(F.substring(content, 1, prefix_bytes)).alias("prefix_hash"),
        F.struct(F.lit(True).alias("present"), *extras).alias("extras"),
    )
    flagged = flag_possible_members(
        keyed_docs, _find_candidate_groups(keyed_docs), "survives"
    )
    full_hash = F.when(F.col("survives"), F.unhex(F.sha2("content", 256)))
    hashed_docs = materialize(
        flagged.select("doc_id", full_hash.alias("full_hash"), "extras")
    )

    candidates = hashed_docs.filter(F.isnotnull("full_hash"))
    groups = candidates.groupBy("full_hash").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    unique_docs = hashed_docs.filter(F.isnull("full_hash")).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    extra_names = hashed_docs.schema["extras"].dataType.names[1:]
    return (
        lookup(candidates, groups, ["full_hash"])
        .unionByName(unique_docs)
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            *[F.col("extras")[name].alias(name) for name in extra_names],
        )
    )


def _find_candidate_groups(keyed_docs: DataFrame) -> DataFrame:
    """Return the (length, prefix hash) pairs shared by more than one row."""
    keys = materialize(keyed_docs.select("length", "prefix_hash"))
    shared_lengths = materialize(
        keys.groupBy("length").count().filter("count > 1").drop("count")
    )
    candidates = keys.join(shared_lengths, "length", "left_semi")
    groups = candidates.groupBy("length", "prefix_hash").count()
    return materialize(groups.filter("count > 1").drop("count"))
