"""Shingle sets, MinHash signatures, and a sequential Bayesian test for pruning candidate pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from marketledger.llm.words import TokenizedTexts, hash_strings

SKETCH_TYPE = "n_shingles long, digest binary, signature array<long>"

# Keep one byte per MinHash value, so a band of eight fits in a long that is also its bucket key.
_HASHES_PER_BAND = 8
_COLLISION_PROBABILITY = 1 / 256

_HASH_BATCH_SIZE = 32
_SHINGLE_BATCH_SIZE = 256

# Odd multipliers derived from the golden ratio, for mixing 64-bit and 32-bit hashes.
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_32 = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle Jaccard similarity is at least ``threshold``.

    LSH banding misses a pair right at the threshold with at most ``miss_probability``, and more
    similar pairs far less often. The Bayesian test splits the same error budget across its batches.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not (0.6 <= self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the threshold must be in [0.6, 1) and the probability in (0, 1)"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to stay within ``miss_probability``."""
        log_band_miss_probability = math.log1p(-(self.threshold**_HASHES_PER_BAND))
        return math.ceil(math.log(self.miss_probability) / log_band_miss_probability)

    def is_reached(self, intersection, union):
        """Check the Jaccard threshold using exact arithmetic on integer arrays or columns."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection * ratio.denominator >= union * ratio.numerator


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text shorter than a shingle produces one shingle, and a text without words produces none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    hashes = hash_strings(words.vocabulary)[words.codes]
    for start, end in pairwise(words.offsets.tolist()):
        width = min(shingle_words, end - start)
        shingles = np.zeros(end - start - width + 1 if width else 0, np.uint64)
        for offset in range(start, start + width):
            shingles *= _MIX_64
            shingles += hashes[offset : offset + len(shingles)]
        shingles.sort()
        is_first_occurrence = np.ones(len(shingles), bool)
        is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
        yield shingles[is_first_occurrence]


def shingle_lists(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Return the output of :func:`compute_shingle_sets` as Arrow lists of longs."""
    sets = compute_shingle_sets(texts, similarity.shingle_words)
    return pa.array(
        [shingles.view(np.int64) for shingles in sets], pa.list_(pa.int64())
    )


def sketch(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Return each text's shingle set size, 128-bit set digest and banded MinHash signature."""
    permutations = _permutation_multipliers(similarity.bands * _HASHES_PER_BAND)
    minhashes = np.full(
        (len(texts), len(permutations)), np.iinfo(np.uint32).max, np.uint32
    )
    sizes, digests = [], []
    for text_minhashes, shingles in zip(
        minhashes, compute_shingle_sets(texts, similarity.shingle_words)
    ):
        sizes.append(len(shingles))
        digests.append(xxhash.xxh3_128_digest(shingles))
        values = (shingles >> 32).astype(np.uint32) | 1
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = values[start : start + _SHINGLE_BATCH_SIZE, None] * permutations
            np.minimum(text_minhashes, permuted.min(axis=0), out=text_minhashes)

    bands = ((minhashes * _MIX_32) >> 24).astype(np.uint8).view(np.int64)
    columns = {
        "n_shingles": pa.array(sizes, pa.int64()),
        "digest": pa.array(digests, pa.binary()),
        "signature": pa.array(list(bands), pa.list_(pa.int64())),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def filter_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    similarity: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that may reach the similarity threshold, based on their signatures.

    Signatures are compared a batch at a time. A pair is pruned as soon as the posterior
    probability that it reaches the threshold is too small (Satuluri and Parthasarathy, 2012).
    """
    hashes = signatures.view(np.uint8)
    matches = np.zeros(len(left), np.int64)
    for batch_index, min_matches in enumerate(matches_needed(similarity)):
        batch = hashes[
            :, batch_index * _HASH_BATCH_SIZE : (batch_index + 1) * _HASH_BATCH_SIZE
        ]
        matches += (batch[left] == batch[right]).sum(axis=1, dtype=np.uint8)
        if not (is_candidate := matches >= min_matches).all():
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
    return left, right


@cache
def matches_needed(similarity: SimilarityConfig) -> tuple[int, ...]:
    """Return the minimum match count to keep a pair after each batch, under a uniform prior."""
    num_hashes = similarity.bands * _HASHES_PER_BAND
    batch_ends = [*range(_HASH_BATCH_SIZE, num_hashes, _HASH_BATCH_SIZE), num_hashes]
    jaccard = (np.arange(200) + 0.5) / 200
    match_prob = jaccard + (1 - jaccard) * _COLLISION_PROBABILITY
    meets_threshold = jaccard >= min(similarity.threshold, jaccard[-1])

    min_matches = []
    for count in batch_ends:
        matches = np.arange(count + 1)[:, None]
        log_likelihood = matches * np.log(match_prob) + (count - matches) * np.log1p(
            -match_prob
        )
        posterior = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        tail_prob = posterior[:, meets_threshold].sum(axis=1) / posterior.sum(axis=1)
        min_matches.append(
            int(np.argmax(tail_prob >= similarity.miss_probability / len(batch_ends)))
        )
    return tuple(min_matches)


@cache
def _permutation_multipliers(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each of which permutes the odd 32-bit integers."""
    multipliers = [
        xxhash.xxh32_intdigest(b"minhash", seed) | 1 for seed in range(count)
    ]
    return np.array(multipliers, np.uint32)
