"""Batch tokenization with dictionary encoding, so each distinct word is processed only once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = sorted(
    {chr(c).encode()[-2] for c in range(0x80, 0x3001) if chr(c).isspace()}
)

_IS_LETTER = np.array([chr(code).isalpha() for code in range(256)])


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens for a batch of texts.

    The tokens of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        cumulative_counts = np.concatenate([[0], np.cumsum(is_nonempty)])
        offsets = cumulative_counts[token_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def with_leading_space(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts before each space or newline that follows a non-whitespace character.

        A period or comma after a Latin-1 letter also starts a token, to reduce vocabulary size.
        Tokenization is lossless, and the vocabulary is binary.
        """
        encoded = texts.cast(pa.large_binary()).to_pylist()
        bounds = np.cumsum([0, *map(len, encoded)])
        data = np.frombuffer(b"".join([*encoded, b"."]), np.uint8)

        spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        prev, prev2 = data[spaces - 1], data[spaces - 2]
        may_be_space = (prev <= ord(" ")) | (
            (prev >= 0x80) & np.isin(prev2, _UNICODE_SPACE_BYTES)
        )
        punct = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        prev = data[punct - 1]
        prev2 = data.take(punct - 2, mode="wrap")
        follows_letter = _IS_LETTER[
            np.where(prev < 0x80, prev, (prev + 0x40) * (prev2 == 0xC3))
        ]
        is_split = np.zeros(len(data), bool)
        is_split[spaces[~may_be_space]] = is_split[punct[follows_letter]] = is_split[
            bounds
        ] = True
        splits = np.flatnonzero(is_split)

        buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ).dictionary_encode()
        return cls(
            words.dictionary, words.indices.to_numpy(), np.searchsorted(splits, bounds)
        )

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each token."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
