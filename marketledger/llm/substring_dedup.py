"""Exact substring deduplication using sharded suffix arrays.

A single suffix array over the corpus would require a cluster-wide sort. However, only suffixes
that start with the same window need to be compared, and those share an anchor. Texts are therefore
split into fragments by anchor, and each anchor's fragments form a *shard* with its own suffix
array, built by Lyndon grouping. Three optimizations limit the cost without missing any repeats:

- Anchors that occur only once are skipped, since their windows cannot match any other window.
- Identical fragments are deduplicated and counted. Until then, only their digests are shuffled.
- Oversized shards (e.g. when a third of the corpus shares a line) are split recursively using
  longer anchors. In the base case, the anchor is the entire window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketledger.llm.documents import (
    document_key,
    flag_possible_members,
    text_or_empty,
    with_document_key,
)
from marketledger.llm.fragments import (
    FRAGMENTS_TYPE,
    split_into_fragments,
    find_repeated_runs,
)
from marketledger.llm.workers import prepare_workers
from marketledger.operators.skew import lookup
from marketledger.session import materialize, temporary_steps

MAX_SHARD_BYTES = 32 << 10

# Target size of a batch of shards sorted together. Sorting uses about 150 times this in memory.
_BYTES_AT_ONCE = 512 << 10

# Factor by which the anchor reach shrinks on each recursive split of a shard.
_REFINEMENT = 8

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, max_shard_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` that also occurs elsewhere,
    in the same text or another. All occurrences are removed, including the first. Spans are
    maximal, sorted, zero-based ``[start, end)`` ranges. They may split a multi-byte character,
    so ``kept`` is binary. ``max_shard_bytes`` does not affect the result.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Texts are
    searched in full regardless of length. Duplicate rows count as repeats of each other, and null
    ids are preserved. Other columns are ignored, and empty input produces an empty result.
    """
    spans = _find_spans_by_text(docs, min_bytes, max_shard_bytes)
    flagged = flag_possible_members(
        _select_keyed_content(docs), spans.select("key"), "may_repeat"
    )
    trimmed = F.arrow_udf(_merge_and_remove_spans, f"spans {_SPANS_TYPE}, kept binary")(
        "content", "spans"
    )
    unchanged = F.struct(
        F.array().cast(_SPANS_TYPE).alias("spans"), F.col("content").alias("kept")
    )

    def select_output(df: DataFrame, outcome: Column) -> DataFrame:
        n_bytes = F.octet_length("content").cast("long").alias("n_bytes")
        return df.withColumn("outcome", outcome).select(
            "key.doc_id", n_bytes, "outcome.*"
        )

    candidates = lookup(flagged.filter("may_repeat"), spans, ["key"], "left")
    return select_output(candidates, trimmed).union(
        select_output(flagged.filter("NOT may_repeat"), unchanged)
    )


def strip_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    gap: str = "",
    max_shard_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Remove repeated substrings from ``text``, preserving all rows and columns for later stages.

    Repeats are defined as in :func:`remove_repeated_substrings`. Partially removed characters are
    dropped entirely, so the output is valid text. The remaining segments are joined with ``gap``,
    which keeps words from running together. Null text stays null, and fully repeated text becomes
    empty. Only rows that may contain a repeat are shuffled.
    """

    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        stripped = [
            gap.join(_decode_outside_spans(text, ranges)) if ranges else text
            for text, ranges in pairs
        ]
        return pa.array(stripped, pa.string())

    spans = _find_spans_by_text(docs, min_bytes, max_shard_bytes).withColumnRenamed(
        "key", "doc"
    )
    flagged = flag_possible_members(
        with_document_key(docs), spans.select("doc"), "may_repeat"
    )
    stripped_row = F.col("row").withField(
        "text", F.arrow_udf(strip_spans, "string")("row.text", "spans")
    )
    candidates = lookup(flagged.filter("may_repeat"), spans, ["doc"], "left").select(
        stripped_row
    )
    return (
        flagged.filter("NOT may_repeat").select("row").union(candidates).select("row.*")
    )


def _select_keyed_content(docs: DataFrame) -> DataFrame:
    return docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("content")
    )


def _find_spans_by_text(
    docs: DataFrame, min_bytes: int, max_shard_bytes: int
) -> DataFrame:
    """Return the ``key`` of each text containing repeats, and the ``spans`` that cover them."""
    if min_bytes < 1:
        raise ValueError("a repeat must have at least one byte")
    prepare_workers(docs.sparkSession)
    with temporary_steps():
        texts = _select_keyed_content(docs).withColumn("copies", F.lit(1).cast("long"))
        repeats = _find_repeated_spans(
            texts, min_bytes, min_bytes - min_bytes // 4, max_shard_bytes
        )
        spans = (
            repeats.distinct()
            .groupBy("key")
            .agg(F.collect_list(F.struct("start", "end")))
        )
        return materialize(spans.toDF("key", "spans"), outlive_block=True)


def _find_repeated_spans(
    texts: DataFrame, window: int, reach: int, max_shard_bytes: int
) -> DataFrame:
    """Return overlapping spans (``key``, ``start``, ``end``) that cover all repeated windows.

    ``texts`` must have ``key``, binary ``content`` and an occurrence count in ``copies``.
    """
    occurrences = _find_shared_anchor_fragments(texts, window, reach)
    fragments = _deduplicate_fragments(occurrences, texts)
    shard_size = F.sum(F.octet_length("content"))
    oversized_shards = materialize(
        fragments.groupBy("anchor")
        .agg(shard_size.alias("size"))
        .filter(F.col("size") > max_shard_bytes)
    )
    if reach == 1 or oversized_shards.isEmpty():
        runs = _search_shards(fragments, window)
    else:
        large, small = (
            fragments.join(oversized_shards, "anchor", how) for how in ("semi", "anti")
        )
        refined = _find_repeated_spans(
            large, window, max(reach // _REFINEMENT, 1), max_shard_bytes
        )
        runs = _search_shards(small, window).union(refined)
    # A fragment's windows start less than one window apart, so its runs overlap into a single span.
    # Merging them before the join produces at most one row per occurrence.
    merged = runs.groupBy("key").agg(F.min("start"), F.max("end"))
    return lookup(
        occurrences, merged.toDF("digest", "first", "after"), ["digest"]
    ).selectExpr("key", "start + first AS start", "start + after AS end")


def _find_shared_anchor_fragments(
    texts: DataFrame, window: int, reach: int
) -> DataFrame:
    """Return the text key, position and digest of each fragment with a repeated anchor."""

    def split_texts(contents: pa.Array) -> pa.Array:
        return split_into_fragments(contents, window, reach)

    with temporary_steps():
        exploded = F.inline_outer(F.arrow_udf(split_texts, FRAGMENTS_TYPE)("content"))
        fragments = materialize(
            texts.select("key", "copies", exploded).filter("anchor IS NOT NULL")
        )
        is_shared = (F.sum("copies") > 1) | F.bool_or("recurs")
        anchors = fragments.groupBy("anchor").agg(is_shared.alias("is_shared"))
        shared_anchors = materialize(anchors.filter("is_shared").select("anchor"))
        return materialize(
            fragments.drop("recurs").join(shared_anchors, "anchor", "semi"),
            outlive_block=True,
        )


def _deduplicate_fragments(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each distinct fragment from its first occurrence, using its digest as ``key``."""
    with temporary_steps():
        first_occurrences = occurrences.groupBy("digest", "anchor", "length").agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct("key", "start")).alias("place"),
        )
        slices = F.collect_list(
            F.struct("place.start", "length", "digest", "anchor", "copies")
        )
        slices_by_text = materialize(
            first_occurrences.groupBy("place.key").agg(slices.alias("wanted"))
        )
        sources = flag_possible_members(
            texts, slices_by_text.select("key"), "needed"
        ).filter("needed")
        joined = (
            sources.select("key", "content")
            .dropDuplicates(["key"])
            .join(slices_by_text, "key")
        )
        fragments = joined.select("content", "wanted").mapInArrow(
            _extract_fragments, "key binary, anchor long, copies long, content binary"
        )
        return materialize(fragments, outlive_block=True)


def _extract_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, slices = batch["content"].to_pylist(), batch["wanted"]
        start, length, digest, anchor, copies = slices.flatten().flatten()
        columns = slices.value_parent_indices(), start, length
        locations = zip(*[column.to_numpy().tolist() for column in columns])
        contents = pa.array(
            [texts[row][offset : offset + size] for row, offset, size in locations],
            pa.binary(),
        )
        yield pa.record_batch(
            {"key": digest, "anchor": anchor, "copies": copies, "content": contents}
        )


def _search_shards(fragments: DataFrame, window: int) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` for the repeated runs in each fragment."""
    shard_size = F.sum(F.octet_length("content")).over(Window.partitionBy("anchor"))
    ordered = fragments.withColumn("size", shard_size).sortWithinPartitions(
        "size", "anchor"
    )
    return ordered.mapInArrow(
        partial(_find_repeats_in_shards, window), "key binary, start long, end long"
    )


def _find_repeats_in_shards(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shards in _rebatch_by_shard(batches):
        anchors = shards["anchor"].to_numpy()
        copies = shards["copies"].to_numpy()
        rows, starts, ends = find_repeated_runs(
            shards["content"].to_pylist(), anchors, copies, window
        )
        yield pa.record_batch(
            {"key": shards["key"].take(rows), "start": starts, "end": ends}
        )


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup fragments into batches of about ``_BYTES_AT_ONCE`` without splitting any shard."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        anchors = pending["anchor"].to_numpy()
        shard_starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        sizes = pending["size"].to_numpy()[shard_starts]
        _, split_indices = np.unique(
            (sizes.cumsum() - sizes) // _BYTES_AT_ONCE, return_index=True
        )
        boundaries = shard_starts[split_indices].tolist()
        yield from (
            pending[start:end] for start, end in zip(boundaries, boundaries[1:])
        )
        pending = pending[boundaries[-1] :]
    if pending is not None:
        yield pending


def _merge_and_remove_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans and return them with the remaining bytes."""
    offsets = np.append(
        0, spans.value_lengths().fill_null(0).to_numpy().cumsum()
    ).tolist()
    flat_spans = list(
        zip(*[column.to_numpy().tolist() for column in spans.flatten().flatten()])
    )
    results = []
    for text, start_offset, end_offset in zip(
        contents.to_pylist(), offsets, offsets[1:]
    ):
        bounds = []
        for start, end in sorted(flat_spans[start_offset:end_offset]):
            if bounds and start <= bounds[-1]:
                bounds[-1] = max(bounds[-1], end)
            else:
                bounds += [start, end]
        gaps = map(slice, [0, *bounds[1::2]], [*bounds[::2], None])
        results.append(
            (list(zip(bounds[::2], bounds[1::2])), b"".join(text[gap] for gap in gaps))
        )
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    return pa.array(
        results, pa.struct({"spans": pa.list_(span_type), "kept": pa.binary()})
    )


def _decode_outside_spans(text: str, spans: list[dict[str, int]]) -> Iterator[str]:
    """Yield the text segments outside the given byte spans, which may overlap."""
    content, offset = text.encode(), 0
    sorted_spans = sorted((span["start"], span["end"]) for span in spans)
    for start, end in [*sorted_spans, (len(content), len(content))]:
        if segment := content[offset:start].decode(errors="ignore"):
            yield segment
        offset = max(offset, end)
