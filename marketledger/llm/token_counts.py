"""Exact token counts for texts of any length, by resynchronizing overlapping chunks.

An encoding uses over a hundred times the memory of its text, so large documents are encoded in
chunks. Splitting a text changes the tokens near the split, so adjacent chunks overlap and are
spliced at a pre-token boundary common to both. This is safe for three reasons:

- The left chunk is correct from its last splice until its final few characters, where lookahead
  by the pre-tokenizer or a special token may be truncated. The splice point precedes those.
- The pre-tokenizer has no lookbehind, so the right chunk is correct from any true boundary onward.
- No token spans two pre-tokens.

If the overlap has no common boundary (e.g. within a very long word), it is doubled until it does.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding

from marketledger.llm.documents import text_or_empty
from marketledger.llm.token_encoding import BatchEncoder
from marketledger.llm.workers import map_texts

# Characters a split pattern may read past a boundary (e.g. for "'re"), plus a safety margin.
_PATTERN_LOOKAHEAD = 8


def count_document_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` per row, in one scan with no shuffle.

    Counts match encoding the full text without added special tokens, regardless of chunk and
    overlap sizes. Null or empty text has 0 bytes and 0 tokens. Duplicate rows are each counted,
    other columns are ignored, and empty input produces an empty result.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    counter_bc = ChunkedCounter.broadcast(docs.sparkSession, tokenizer_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        needs_chunking = pc.utf8_length(texts).to_numpy() > chunk_chars + overlap_chars
        counts = np.zeros(len(texts), np.int64)
        # Texts that fit in one chunk need no splicing, so encode them without offsets.
        counts[~needs_chunking] = counter_bc.value.encode(
            texts.filter(~needs_chunking)
        )[0]
        for row in np.flatnonzero(needs_chunking):
            counts[row] = counter_bc.value.count(
                texts[row].as_py(), chunk_chars, overlap_chars
            )
        return pa.array(counts)

    return docs.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        map_texts(count_tokens, F.col("text"), "long").alias("n_tokens"),
    )


@dataclass(frozen=True)
class _Chunk:
    """The encoding of ``text[start:end]``."""

    start: int
    end: int
    encoding: Encoding

    def boundaries(self, backwards: bool = False) -> Iterator[tuple[int, int]]:
        """Yield the starting text offset and token index of each pre-token except the first.

        A normalizer can expand one character into two pre-tokens. Such boundaries are skipped
        because the text cannot be split there.
        """
        tokens = range(1, len(self.encoding))
        word_of = self.encoding.token_to_word
        span_of = self.encoding.token_to_chars
        for token in reversed(tokens) if backwards else tokens:
            if (
                word_of(token) != word_of(token - 1)
                and span_of(token - 1)[1] <= span_of(token)[0]
            ):
                yield self.start + span_of(token)[0], token


class ChunkedCounter(BatchEncoder):
    """Token counter that keeps only two chunk encodings in memory at a time."""

    def count(self, text: str, chunk_chars: int, overlap_chars: int) -> int:
        """Return the number of tokens in the full text."""
        left = self._encode(text, 0, chunk_chars + overlap_chars)
        # Token count up to the last splice, and the index of the left chunk's first token after it.
        total, start_token = 0, 0
        while left.end < len(text):
            start = left.end - overlap_chars
            overlap = overlap_chars
            right = self._encode(text, start, start + overlap + chunk_chars)
            while not (splice := self._splice(left, right)):
                overlap *= 2
                left = self._encode(text, left.start, start + overlap)
                if left.end == len(text):
                    return total + len(left.encoding) - start_token
                right = self._encode(text, start, start + overlap + chunk_chars)
            total += splice[0] - start_token
            left, start_token = right, splice[1]
        return total + len(left.encoding) - start_token

    def _encode(self, text: str, start: int, end: int) -> _Chunk:
        encoding = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        return _Chunk(start, min(end, len(text)), encoding)

    def _splice(self, left: _Chunk, right: _Chunk) -> tuple[int, int] | None:
        """Return each chunk's token index at their first safe common boundary, if there is one."""
        stable_end = left.end - self._lookahead
        left_boundaries = {}
        for position, token in left.boundaries(backwards=True):
            if position <= right.start:
                break
            left_boundaries[position] = token
        for position, token in right.boundaries():
            if position > stable_end:
                break
            if position in left_boundaries:
                return left_boundaries[position], token
        return None

    @cached_property
    def _lookahead(self) -> int:
        added_tokens = json.loads(self.definition)["added_tokens"]
        return _PATTERN_LOOKAHEAD + max(
            (len(token["content"]) for token in added_tokens), default=0
        )
