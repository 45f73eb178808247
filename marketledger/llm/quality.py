"""A k-nearest-neighbours (k-NN) classifier for text quality.

Texts are encoded as TF-IDF vectors over three kinds of terms: words, word shapes and word repeat
distances. A truncated SVD of the labelled examples defines the latent semantic space. The example
embeddings are broadcast, and documents are scored in batches by exact nearest-neighbour search.
Scoring requires a single scan and no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.llm.documents import sample_labelled_documents
from marketledger.llm.words import TokenizedTexts, hash_strings
from marketledger.llm.workers import map_texts

# A word shape encodes trailing punctuation, case, whether the word is alphabetic, and length.
_PUNCTUATION = pa.array(list(string.punctuation))
_LENGTH_BOUNDARIES = (4, 10, 25)
_SHAPE_DIMENSIONS = (len(_PUNCTUATION) + 1, 4, 2, len(_LENGTH_BOUNDARIES) + 1)
_NUM_SHAPES = int(np.prod(_SHAPE_DIMENSIONS))

# Number of preceding words to check for a repeat.
_MAX_REPEAT_DISTANCE = 3

# Documents per matrix multiplication.
_BLOCK_ROWS = 128


@dataclass(frozen=True)
class QualityModel:
    """A latent-space projection and the embeddings of the labelled examples.

    The model stores ``(terms + examples) * dimensions`` values, regardless of corpus size.
    """

    word_buckets: int
    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed texts as unit vectors in the latent space; texts without words get zero vectors."""
        return _normalize_rows(
            term_frequencies(texts, self.word_buckets) @ self.projection
        )

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the similarity-weighted fraction of positive labels among each text's neighbours."""
        if not len(self.labels):
            return pa.array(
                np.where(np.diff(TokenizedTexts.of(texts).offsets) > 0, 0.5, 0.0)
            )
        embeddings = self.embed(texts)
        batches = np.split(embeddings, range(_BLOCK_ROWS, len(embeddings), _BLOCK_ROWS))
        return pa.array(np.concatenate([self._vote(batch) for batch in batches]))

    def _vote(self, embeddings: np.ndarray) -> np.ndarray:
        similarities = embeddings @ self.examples.T
        k = min(self.neighbours, len(self.labels))
        kth_similarity = np.partition(similarities, -k, axis=1)[:, [-k]]
        # The tolerance and rounding make scores independent of a row's position in its batch.
        rows, neighbour_indices = np.nonzero(
            similarities >= np.maximum(kth_similarity - 1e-12, 1e-6)
        )
        weights = similarities[rows, neighbour_indices] ** self.sharpness
        positive_weight = np.bincount(
            rows, weights * self.labels[neighbour_indices], len(embeddings)
        )
        total_weight = np.bincount(rows, weights, len(embeddings))
        return np.round(
            positive_weight / np.where(total_weight > 0, total_weight, 1.0), 9
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 5000,
    dimensions: int = 64,
    word_buckets: int = 1024,
    neighbours: int = 9,
    sharpness: float = 16.0,
) -> QualityModel:
    """Fit a model on up to ``max_examples`` documents labelled in ``labels`` (doc_id, label).

    This limit also bounds the data collected to the driver: 4 bytes per example per term, or 42 MB
    by default. Each neighbour is weighted by its cosine similarity raised to ``sharpness``.
    Examples with no words or without a label of 0 or 1 are excluded.
    """
    features = map_texts(
        partial(_term_frequency_arrays, word_buckets), F.col("text"), "array<float>"
    )
    sample = sample_labelled_documents(docs, labels, max_examples)
    table = (
        sample.select("doc_id", "label", features.alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    matrix = (
        pc.list_flatten(table["terms"])
        .to_numpy()
        .reshape(-1, _term_count(word_buckets))
    )
    has_words = matrix.any(axis=1)
    matrix = matrix[has_words]
    example_labels = table["label"].to_numpy()[has_words]

    idf = 1 + np.log((1 + len(matrix)) / (1 + np.count_nonzero(matrix, axis=0)))
    matrix *= idf.astype(np.float32)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    components = _top_singular_vectors(matrix, dimensions)
    embeddings = _normalize_rows((matrix @ components).astype(float))
    projection = idf[:, None] * components
    return QualityModel(
        word_buckets, projection, embeddings, example_labels, neighbours, sharpness
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for each row, based only on its full text.

    Text that is null, blank or not similar to any example scores 0. If the model has no examples,
    all non-blank text scores 0.5. All examples tied for k-th nearest are included. Duplicate rows
    get the same score, other columns are ignored, and empty input returns an empty result.
    """
    return docs.select("doc_id", _score_column(docs, model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows of ``docs`` whose :func:`score_quality` score is at least ``threshold``."""
    return docs.filter(_score_column(docs, model) >= threshold)


def term_frequencies(texts: pa.Array, word_buckets: int) -> np.ndarray:
    """Return a document-term matrix of ``sqrt(term count / word count)``, one row per text."""
    tokens = TokenizedTexts.of(texts)
    text_indices = tokens.owners()
    num_terms = _term_count(word_buckets)
    buckets = (hash_strings(pc.utf8_lower(tokens.vocabulary)) % word_buckets).astype(
        np.int64
    )

    repeat_distance = np.zeros(len(text_indices), np.int64)
    for lag in range(_MAX_REPEAT_DISTANCE, 0, -1):
        is_repeat = (tokens.codes[lag:] == tokens.codes[:-lag]) & (
            text_indices[lag:] == text_indices[:-lag]
        )
        repeat_distance[lag:][is_repeat] = lag

    term_indices = [
        buckets[tokens.codes],
        word_buckets + _encode_word_shapes(tokens.vocabulary)[tokens.codes],
        word_buckets + _NUM_SHAPES + repeat_distance,
    ]
    counts = np.bincount(
        (text_indices * num_terms + term_indices).ravel(),
        minlength=len(texts) * num_terms,
    )
    return np.sqrt(
        counts.reshape(-1, num_terms) / np.maximum(np.diff(tokens.offsets), 1)[:, None]
    )


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        lambda texts: broadcast_model.value.score(texts), F.col("text"), "double"
    )


def _term_count(word_buckets: int) -> int:
    return word_buckets + _NUM_SHAPES + _MAX_REPEAT_DISTANCE + 1


def _term_frequency_arrays(word_buckets: int, texts: pa.Array) -> pa.Array:
    frequencies = term_frequencies(texts, word_buckets).astype(np.float32)
    return pa.array(list(frequencies), pa.list_(pa.float32()))


def _encode_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    def to_mask(predicate) -> np.ndarray:
        return predicate(vocabulary).to_numpy(zero_copy_only=False)

    punctuation_index = pc.index_in(
        pc.utf8_slice_codeunits(vocabulary, -1), _PUNCTUATION
    ).fill_null(len(_PUNCTUATION))
    case_masks = [
        to_mask(pc.utf8_is_lower),
        to_mask(pc.utf8_is_title),
        to_mask(pc.utf8_is_upper),
    ]
    length_bin = np.digitize(pc.utf8_length(vocabulary).to_numpy(), _LENGTH_BOUNDARIES)
    shape_features = (
        punctuation_index.to_numpy(),
        np.select(case_masks, [1, 2, 3]),
        to_mask(pc.utf8_is_alpha),
        length_bin,
    )
    return np.ravel_multi_index(shape_features, _SHAPE_DIMENSIONS)


def _top_singular_vectors(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomised subspace iteration."""
    subspace_dim = min(dimensions + 10, *matrix.shape)
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], subspace_dim), np.float32
    )
    if not subspace_dim:
        return basis
    for _ in range(4):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    return basis @ np.linalg.svd(matrix @ basis, full_matrices=False).Vh[:dimensions].T


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1.0)
