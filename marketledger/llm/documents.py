"""Document keys, and helpers that select documents without shuffling the rest of the corpus."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size in bits of each chunk built by Spark's bitmap aggregate.
_CHUNK_BITS = 32_768
_BITS_PER_KEY = 32

# Caps the broadcast bitmap at 128 MiB.
_MAX_CHUNKS = 32_768


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return the key as ``doc``, with the input columns nested in ``row`` to avoid collisions."""
    return docs.select(document_key().alias("doc"), F.struct("*").alias("row"))


def flag_possible_members(
    df: DataFrame, keys: DataFrame, flag_column: str
) -> DataFrame:
    """Flag every row whose key is in ``keys``, with a false positive rate of about 3%.

    The key consists of all columns of ``keys``, which is read twice. The keys are broadcast as a
    hashed bitmap of at most 128 MiB, so ``df`` is never shuffled. Beyond 30 million keys the bitmap
    stops growing and the false positive rate increases.
    """
    num_chunks = min(
        max(math.ceil(keys.count() * _BITS_PER_KEY / _CHUNK_BITS), 1), _MAX_CHUNKS
    )
    key_hash = F.xxhash64(*keys.columns)
    chunk = F.pmod(F.shiftright(key_hash, 16), F.lit(num_chunks))
    position = F.pmod(key_hash, F.lit(_CHUNK_BITS))
    bitmap = keys.groupBy(chunk.alias("bitmap_chunk")).agg(
        F.bitmap_construct_agg(position).alias("bitmap")
    )
    byte = F.conv(
        F.hex(F.substring("bitmap", F.shiftright(position, 3) + 1, 1)), 16, 10
    )
    is_set = F.getbit(byte.cast("int"), position % 8).eqNullSafe(1)
    joined = df.join(F.broadcast(bitmap), chunk == F.col("bitmap_chunk"), "left")
    return joined.withColumn(flag_column, is_set).drop("bitmap_chunk", "bitmap")


def drop_documents(
    docs: DataFrame, drop_keys: DataFrame, dedup_keys: DataFrame | None = None
) -> DataFrame:
    """Drop rows whose ``doc`` key is in ``drop_keys``, and deduplicate those in ``dedup_keys``.

    Only rows that may match these keys are shuffled. The key DataFrames are read several times.
    """
    all_keys = drop_keys if dedup_keys is None else drop_keys.union(dedup_keys)
    flagged = flag_possible_members(with_document_key(docs), all_keys, "is_listed")
    candidates = flagged.filter("is_listed")
    if dedup_keys is not None:
        candidates = candidates.dropDuplicates(["doc"])
    retained = candidates.join(drop_keys, "doc", "left_anti")
    return flagged.filter("NOT is_listed").unionByName(retained).select("row.*")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1, conflicting labels and
    labels of missing documents are ignored. Ids are sampled by hash, so results are deterministic.
    """
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.max(text_or_empty()).alias("text"))
