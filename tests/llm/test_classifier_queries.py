"""Check every score from both classifier queries against a Python reference implementation."""

import math
import string
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from marketledger.llm import queries
from marketledger.llm.toxic_terms import fold
from tests.results import rows


@pytest.fixture
def scored(spark, data_dir, monkeypatch):
    """Provide a helper that runs a query and returns its rows, document texts and fitted model."""

    def run_query(query, fit_name):
        models = []
        original_fit = getattr(queries, fit_name)
        monkeypatch.setattr(
            queries,
            fit_name,
            lambda *args: models.append(original_fit(*args)) or models[0],
        )
        texts = rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
        return rows(query(spark, data_dir)), texts, models[0]

    return run_query


def assert_scores(result, texts, score_fn, held_out, folds, threshold):
    assert len(result) == len(texts)
    for row, (doc_id, text) in zip(result, texts):
        score = score_fn(text or "")
        fold_id = zlib.crc32(str(doc_id).encode()) % folds
        approx_score = pytest.approx(score, abs=1e-6)
        assert row == (doc_id, fold_id == held_out, approx_score, score >= threshold)


def encode_word_shape(word):
    punctuation_index = (string.punctuation + word[-1]).index(word[-1])
    case = 1 if word.islower() else 2 if word.istitle() else 3 if word.isupper() else 0
    length_bucket = sum(len(word) >= boundary for boundary in (4, 10, 25))
    return ((punctuation_index * 4 + case) * 2 + word.isalpha()) * 4 + length_bucket


def test_quality_scores_match_weighted_knn_reference(scored):
    result, texts, model = scored(queries.document_quality, "fit_quality_model")

    def compute_score(text):
        words = [word.decode() for word in text.encode().split()]
        term_counts = Counter()
        for pos, word in enumerate(words):
            previous_words = words[max(pos - 3, 0) : pos][::-1]
            repeat_distance = (
                previous_words.index(word) + 1 if word in previous_words else 0
            )
            term_counts[
                xxhash.xxh3_64_intdigest(word.lower().encode()) % model.word_buckets
            ] += 1
            term_counts[model.word_buckets + encode_word_shape(word)] += 1
            term_counts[len(model.projection) - 4 + repeat_distance] += 1
        if not words:
            return 0.0
        vector = sum(
            math.sqrt(count) * model.projection[term]
            for term, count in term_counts.items()
        )
        cosines = model.examples @ vector / np.linalg.norm(vector)
        neighbour_mask = cosines >= sorted(cosines)[-model.neighbours] - 1e-12
        return np.average(
            model.labels[neighbour_mask],
            weights=cosines[neighbour_mask] ** model.sharpness,
        )

    assert_scores(result, texts, compute_score, held_out=1, folds=3, threshold=0.5)


def test_toxicity_scores_match_brute_force_lexicon_search(scored):
    result, texts, lexicon = scored(queries.document_toxicity, "learn_lexicon")
    phrase_tokens = {
        phrase: fold(phrase).split()
        for phrase in [*lexicon.weights, *lexicon.exceptions]
    }

    def matches_token(word, token, is_stem):
        length_matches = len(word) > len(token) if is_stem else len(word) == len(token)
        return length_matches and all(
            a == b or (a == "1" and b in "il") for a, b in zip(word, token)
        )

    def find_spans(phrase, words):
        tokens = phrase_tokens[phrase]
        stem_flags = [False] * (len(tokens) - 1) + [phrase.endswith("*")]
        return [
            (pos, pos + len(tokens))
            for pos in range(len(words) - len(tokens) + 1)
            if words[pos][0] in (tokens[0][0], "1")
            and all(
                map(matches_token, words[pos : pos + len(tokens)], tokens, stem_flags)
            )
        ]

    def compute_score(text):
        words = fold(text).split()
        exception_spans = [
            span for phrase in lexicon.exceptions for span in find_spans(phrase, words)
        ]
        max_weights = Counter()
        for term, weight in lexicon.weights.items():
            for start, end in find_spans(term, words):
                if not any(
                    span_start <= start and end <= span_end
                    for span_start, span_end in exception_spans
                ):
                    max_weights[start] = max(max_weights[start], weight)
        odds = (
            max_weights.total() / math.sqrt(len(words) or 1) / lexicon.midpoint
        ) ** 4
        return odds / (1 + odds)

    assert_scores(result, texts, compute_score, held_out=2, folds=4, threshold=0.3)
