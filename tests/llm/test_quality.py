"""Tests for the nearest-neighbour quality classifier. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from marketledger.llm import queries
from marketledger.llm.documents import sample_labelled_documents
from marketledger.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.llm.corpus import documents, labels, prose, words
from tests.results import assert_results_equal, rows


def shouted(seed):
    return "!! ".join(words(seed, 60)).upper()


def stuttered(seed):
    return " ".join(word for word in words(seed, 4) for _ in range(15))


@pytest.fixture(scope="module")
def model(spark):
    text_generators = [prose, prose, shouted, stuttered]
    docs_df = documents(spark, [text_generators[n % 4](n) for n in range(40)])
    return fit_quality_model(
        docs_df, labels(spark, [(n, int(n % 4 < 2)) for n in range(40)])
    )


def test_batched_scores_match_per_document_scores(model):
    texts = pa.array(
        [f"{prose(n, n % 90)} {shouted(n)[: n % 300]} x" for n in range(300)]
    )

    expected = []
    for vector in model.embed(texts):
        similarities = np.array([vector @ example for example in model.examples])
        nearest = np.argsort(similarities)[-model.neighbours :]
        expected.append(
            np.average(model.labels[nearest], weights=similarities[nearest] ** 16)
        )

    assert model.score(texts).to_pylist() == pytest.approx(expected, abs=1e-8)
    assert any(0.05 < score < 0.95 for score in expected)


def test_scores_full_text_and_handles_edge_case_rows(spark, model):
    high_quality = [(1, prose(100)), (1, prose(100)), (None, prose(101, 200_000))]
    text_with_noisy_suffix = prose(102) + f" {shouted(103)}" * 500
    low_quality = [
        (2, shouted(104)),
        (3, stuttered(105)),
        (4, text_with_noisy_suffix),
        (5, None),
        (6, " \n"),
    ]
    docs_df = documents(spark, high_quality + low_quality)

    assert_results_equal(
        drop_low_quality(docs_df, model), documents(spark, high_quality)
    )
    assert rows(score_quality(docs_df, model))[-2:] == [(5, 0), (6, 0)]
    assert rows(score_quality(documents(spark, []), model)) == []


def test_includes_tied_neighbours_and_returns_neutral_score_when_untrained(spark):
    docs_df = documents(spark, ["same text"] * 4)
    tied_model = fit_quality_model(
        docs_df, labels(spark, [(0, 1), (1, 0), (2, 0), (3, 0)]), neighbours=1
    )

    assert set(rows(score_quality(docs_df, tied_model), "score")) == {(0.25,)}
    untrained_model = fit_quality_model(docs_df, labels(spark, []))
    assert set(rows(score_quality(docs_df, untrained_model), "score")) == {(0.5,)}


def test_sample_respects_limit_and_skips_invalid_labels(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = labels(
        spark, [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (None, 1), (9, 1)]
    )

    assert rows(sample_labelled_documents(docs_df, labels_df, 10)) == [
        (1, 1, "a"),
        (2, 0, ""),
    ]
    assert sample_labelled_documents(docs_df, labels_df, 1).count() == 1


def test_held_out_accuracy(spark, data_dir):
    scored_df = queries.document_quality(spark, data_dir).filter("held_out")
    labels_df = queries.read_labels(spark, data_dir, "quality")

    outcomes = rows(scored_df.join(labels_df, "doc_id"), "label", "predicted")

    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for actual, predicted in outcomes
                    if actual == label
                ]
            )
            > 0.9
        )
