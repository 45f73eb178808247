"""Split texts into fragments so that equal windows can be grouped, and find repeated windows.

A *window* is a substring of the minimum repeat length. Its *anchor* is the minimum hash among
the shorter substrings that start in its first ``reach`` bytes, so equal windows have equal anchors
(minimizers: Roberts et al., 2004). A *fragment* is a run of at most ``reach`` windows with the same
anchor, and each window of a text belongs to exactly one fragment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from marketledger.llm.suffix_array import concat_ranges, build_suffix_arrays

FRAGMENTS_TYPE = "array<struct<start: int, length: int, anchor: long, recurs: boolean, digest: binary>>"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Hashes use eight times the memory of their text, so long texts are processed in segments.
_WINDOW_BATCH_SIZE = 1 << 15

_FRAGMENT_FIELDS = {
    "start": np.int32,
    "length": np.int32,
    "anchor": np.int64,
    "recurs": np.bool_,
}


def split_into_fragments(texts: pa.Array, window_size: int, reach: int) -> pa.Array:
    """Split each binary text into fragments, each with its span, anchor and 128-bit digest.

    ``recurs`` is false only if no two windows within the fragment can be equal.
    """
    parts = [tuple(np.empty(0, dtype) for dtype in _FRAGMENT_FIELDS.values())]
    digests, offsets = [], [0]
    for text in texts.to_pylist():
        for segment_start in range(0, len(text) - window_size + 1, _WINDOW_BATCH_SIZE):
            segment = text[
                segment_start : segment_start + _WINDOW_BATCH_SIZE + window_size - 1
            ]
            starts, lengths, *anchor_fields = _split_text(
                np.frombuffer(segment, np.uint8), window_size, reach
            )
            spans = map(slice, starts.tolist(), (starts + lengths).tolist())
            digests += [xxhash.xxh3_128_digest(segment[span]) for span in spans]
            parts.append((starts + segment_start, lengths, *anchor_fields))
        offsets.append(len(digests))

    dtypes = _FRAGMENT_FIELDS.values()
    columns = [
        np.concatenate(values, dtype=dtype)
        for values, dtype in zip(zip(*parts), dtypes)
    ]
    fragments = pa.StructArray.from_arrays(
        [*columns, pa.array(digests, pa.binary())], [*_FRAGMENT_FIELDS, "digest"]
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), fragments)


def find_repeated_runs(
    fragments: list[bytes],
    anchors: np.ndarray,
    copy_counts: np.ndarray,
    window_size: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fragment index, start and end of each run of windows that occur more than once.

    Fragments with the same anchor must be adjacent. They share one suffix array, in which equal
    windows are neighbours. Each window is weighted by its fragment's entry in ``copy_counts``.
    """
    lengths = np.fromiter(map(len, fragments), np.int64, len(fragments))
    starts = lengths.cumsum() - lengths
    window_counts = lengths - window_size + 1
    content = np.frombuffer(b"".join(fragments), np.uint8)
    fragment_ids = np.full(len(content), -1)
    fragment_ids[concat_ranges(starts, window_counts)] = np.arange(
        len(fragments)
    ).repeat(window_counts)

    shard_starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    suffixes = build_suffix_arrays(content, np.add.reduceat(lengths, shard_starts))
    suffixes = suffixes[fragment_ids[suffixes] >= 0]
    group_ids = np.concatenate(
        [[0], *_flag_window_changes(content, suffixes, window_size)]
    ).cumsum()

    fragment_ids[
        suffixes[
            np.bincount(group_ids, copy_counts[fragment_ids[suffixes]])[group_ids] == 1
        ]
    ] = -1
    boundaries = np.flatnonzero(np.diff(fragment_ids, prepend=-1, append=-1))
    is_run = fragment_ids[boundaries[:-1]] >= 0
    run_starts = boundaries[:-1][is_run]
    run_ends = boundaries[1:][is_run]
    run_fragments = fragment_ids[run_starts]
    return (
        run_fragments,
        run_starts - starts[run_fragments],
        run_ends - starts[run_fragments] + window_size - 1,
    )


def _flag_window_changes(
    content: np.ndarray, suffixes: np.ndarray, window_size: int
) -> Iterator[np.ndarray]:
    """For each suffix after the first, flag whether its window differs from the previous one."""
    windows = np.ndarray(
        len(content) - window_size + 1, f"S{window_size}", content, strides=1
    )
    batch_size = max(8 * _WINDOW_BATCH_SIZE // window_size, 1)
    for start in range(0, len(suffixes), batch_size):
        batch = windows[suffixes[start : start + batch_size + 1]]
        yield batch[1:] != batch[:-1]


def _split_text(
    text: np.ndarray, window_size: int, reach: int
) -> tuple[np.ndarray, ...]:
    hashes = _hash_windows(text, window_size - reach + 1)
    anchors = _reduce_sliding_windows(hashes, 1, reach, np.minimum)
    same_anchor = anchors[1:] == anchors[:-1]
    boundaries = np.concatenate([[True], ~same_anchor, [True]]).nonzero()[0]

    # A window can repeat within a run only if its anchor hash enters the sliding range again.
    recurrences = (same_anchor & (hashes[reach:] == anchors[1:])).nonzero()[0] + 1
    if len(recurrences):
        split_counts = -(-np.diff(boundaries) // reach)
        starts = (
            boundaries[:-1].repeat(split_counts)
            + concat_ranges(np.zeros_like(split_counts), split_counts) * reach
        )
        boundaries = np.append(starts, boundaries[-1])
    starts = boundaries[:-1]
    recurs = np.zeros(len(starts), bool)
    recurs[starts.searchsorted(recurrences, "right") - 1] = True
    return (
        starts,
        boundaries[1:] - starts + window_size - 1,
        anchors[starts].view(np.int64),
        recurs,
    )


def _hash_windows(text: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes. Collisions affect performance, not correctness."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        combined = left >> np.uint64(29)
        combined ^= left
        combined += right
        combined *= _HASH_MULTIPLIER
        return combined

    word_size = 8 if width >= 8 else 1
    words = np.ndarray(len(text) - word_size + 1, f"<u{word_size}", text, strides=1)
    return _reduce_sliding_windows(
        words * _HASH_MULTIPLIER, word_size, width, combine_hashes
    )


def _reduce_sliding_windows(
    values: np.ndarray, span: int, width: int, combine: Callable
) -> np.ndarray:
    """Combine values covering ``span`` positions into sliding windows of ``width``, by doubling."""
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
