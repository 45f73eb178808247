"""Tests for suffix arrays and substring deduplication against brute force on synthetic texts."""

import hashlib
import random
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketledger.llm import queries, substring_dedup
from marketledger.llm.fragments import split_into_fragments
from marketledger.llm.substring_dedup import (
    remove_repeated_substrings,
    strip_repeated_substrings,
)
from marketledger.llm.suffix_array import build_suffix_arrays
from tests.llm.corpus import documents, prose
from tests.results import rows

BYTE_FRAGMENTS = st.sampled_from([b"a", b"b", b"ab", b"\x00", b"\xff"])
REPETITIVE_BYTES = st.lists(BYTE_FRAGMENTS, max_size=30).map(b"".join)


def brute_force(docs, min_bytes):
    """Yield each document's ID, size, removed spans and retained bytes by counting all windows."""
    contents = [(text or "").encode() for _, text in docs]
    windows = [
        [c[offset : offset + min_bytes] for offset in range(len(c) - min_bytes + 1)]
        for c in contents
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), content, doc_windows in zip(docs, contents, windows):
        removal_mask = bytearray(len(content))
        for offset, window in enumerate(doc_windows):
            if counts[window] > 1:
                removal_mask[offset : offset + min_bytes] = b"x" * min_bytes
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        yield doc_id, len(content), spans, bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )


def assert_equals_brute_force(spark, docs, min_bytes, **options):
    actual = rows(
        remove_repeated_substrings(documents(spark, docs), min_bytes, **options)
    )

    assert Counter(map(repr, actual)) == Counter(
        map(repr, brute_force(docs, min_bytes))
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(REPETITIVE_BYTES | st.binary(max_size=30), max_size=5))
def test_suffix_arrays_are_sorted_per_string(strings):
    lengths = np.array([len(string) for string in strings], np.int64)

    actual = build_suffix_arrays(np.frombuffer(b"".join(strings), np.uint8), lengths)

    assert actual.tolist() == [
        start + offset
        for string, start in zip(strings, lengths.cumsum() - lengths)
        for offset in sorted(range(len(string)), key=lambda offset: string[offset:])
    ]


@settings(max_examples=200, deadline=None)
@given(REPETITIVE_BYTES, st.integers(1, 12), st.integers(1, 12))
def test_every_window_is_in_one_fragment_and_equal_windows_share_an_anchor(
    text, window_size, max_windows
):
    (fragments,) = split_into_fragments(
        pa.array([text]), window_size, min(max_windows, window_size)
    ).to_pylist()

    anchors, covered_offsets = {}, []
    for fragment in fragments:
        starts = range(
            fragment["start"], fragment["start"] + fragment["length"] - window_size + 1
        )
        windows = {text[offset : offset + window_size] for offset in starts}
        assert len(starts) <= max_windows
        assert fragment["recurs"] or len(windows) == len(starts)
        assert {
            anchors.setdefault(window, fragment["anchor"]) for window in windows
        } == {fragment["anchor"]}
        covered_offsets += starts
    assert covered_offsets == list(range(len(text) - window_size + 1))


@pytest.mark.parametrize("min_bytes", [1, 13])
def test_matches_brute_force_on_random_texts(spark, min_bytes):
    rng = random.Random(min_bytes)
    texts = ["".join(rng.choices("aab\0é", k=rng.randint(0, 120))) for _ in range(200)]

    assert_equals_brute_force(spark, list(enumerate([*texts, "z"])), min_bytes)


def test_handles_edge_case_rows_and_repeats_at_length_threshold(spark):
    passage = prose(1, 100)
    long_text = prose(2, 30_000)
    docs = [
        *[
            (1, None),
            (2, ""),
            (3, "short"),
            (3, "short"),
            (None, prose(3)),
            (None, prose(4)),
        ],
        *[(4, prose(5))] * 2,
        *[(5, f"1{passage[:199]}2"), (6, f"3{passage[:199]}4")],
        *[(7, f"5{passage[200:400]}6"), (8, f"7{passage[200:400]}8")],
        *[(9, "x" * 200), (10, "y" * 201), (11, "ü" * 5000), (12, "abc" * 67)],
        *[
            (13, long_text),
            (14, long_text[32_700:33_000]),
            (15, f"{prose(6)}|{prose(7)}|{prose(6)}"),
        ],
        *[(16, prose(8)[:150]), (17, prose(8)[150:]), (18, prose(8)[:300])],
    ]

    assert_equals_brute_force(spark, docs, 200)
    assert rows(remove_repeated_substrings(documents(spark, []))) == []


def test_shard_size_is_bounded_when_all_texts_share_a_line(spark, monkeypatch):
    shared_line = prose(1, 60)
    original_search_shards = substring_dedup._search_shards
    max_shard_sizes = []
    texts = [
        f"{prose(n, 20)} {shared_line[: 150 + n % 80]} {prose(-n - 500, 20)}"
        for n in range(2, 400)
    ]

    def spy_search_shards(fragments, window):
        shard_sizes = Counter()
        for anchor, content in rows(fragments, "anchor", "content"):
            shard_sizes[anchor] += len(content)
        max_shard_sizes.append(max(shard_sizes.values(), default=0))
        return original_search_shards(fragments, window)

    monkeypatch.setattr(substring_dedup, "_search_shards", spy_search_shards)
    assert_equals_brute_force(spark, list(enumerate(texts)), 200, max_shard_bytes=2000)

    assert len(max_shard_sizes) > 2 and max(max_shard_sizes) <= 2000


def test_emits_one_span_per_fragment_after_repeated_shard_splits(spark):
    text = prose(1, 200).encode()
    duplicates = [(key, text, 1) for key in range(5)]
    texts_df = spark.createDataFrame(
        duplicates, "key long, content binary, copies long"
    )
    (fragments,) = split_into_fragments(pa.array([text]), 200, 15).to_pylist()

    spans_df = substring_dedup._find_repeated_spans(
        texts_df, 200, 15, max_shard_bytes=100
    )

    assert rows(spans_df) == [
        (key, fragment["start"], fragment["start"] + fragment["length"])
        for key in range(5)
        for fragment in fragments
    ]


def test_stripping_preserves_columns_and_character_boundaries(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("aéèũ😀😁", k=rng.randint(0, 40))) for _ in range(150)]
    docs = [
        *enumerate([*texts, None, ""]),
        (None, "zyxwv"),
        *[(500, "the same row twice")] * 2,
    ]
    docs_df = documents(spark, docs)

    def strip_by_character(text, spans):
        removed_offsets = {
            offset for span in spans for offset in range(span["start"], span["end"])
        }
        boundaries = [0, *accumulate(len(char.encode()) for char in text)]
        keep_mask = [
            removed_offsets.isdisjoint(range(*byte_range))
            for byte_range in zip(boundaries, boundaries[1:])
        ]
        masked_text = "".join(
            char if keep else "|" for char, keep in zip(text, keep_mask)
        )
        return re.sub(r"\|+", "|", masked_text).strip("|")

    stripped_df = strip_repeated_substrings(docs_df, 15, gap="|")

    expected = [
        (doc_id, text and strip_by_character(text, spans), "other")
        for (doc_id, text), (_, _, spans, _) in zip(docs, brute_force(docs, 15))
    ]
    assert stripped_df.columns == docs_df.columns
    assert Counter(rows(stripped_df, "doc_id", "text", "row")) == Counter(expected)
    assert sum("|" in (text or "") for _, text, _ in expected) > 20
    assert rows(strip_repeated_substrings(documents(spark, []))) == []


def test_query_matches_brute_force(spark, data_dir):
    docs = rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")

    assert rows(queries.repeated_substrings(spark, data_dir)) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force(docs, 200)
    ]
