"""Tests of whitening against a full singular value decomposition (SVD), using synthetic vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketledger.llm import queries
from marketledger.llm.whitening import (
    WhiteningModel,
    fit_whitening,
    identity_error,
    whitened,
)
from tests.llm.corpus import documents
from tests.results import assert_results_equal, evaluate, rows, run_sql

SCHEMA = "vec_id long, embedding array<double>"


def embeddings(spark, vectors):
    return documents(spark, list(enumerate(vectors)), SCHEMA)


def make_vectors_with_stddevs(stddevs, count=500):
    """Return zero-mean rows with the given standard deviations along random orthogonal axes."""
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(count, len(stddevs)))
    left, _ = np.linalg.qr(noise - noise.mean(axis=0))
    right, _ = np.linalg.qr(rng.normal(size=(len(stddevs), len(stddevs))))
    return left * math.sqrt(count) * stddevs @ right


def test_preserves_low_variance_components_lost_by_covariance_method(spark):
    stddevs = np.logspace(0, -10, 11)
    matrix = make_vectors_with_stddevs(stddevs)
    vectors_df = embeddings(spark, matrix.tolist()).repartition(5)

    model = fit_whitening(vectors_df)

    assert np.sqrt(model.variances) == pytest.approx(stddevs, rel=1e-5, abs=0)
    assert identity_error(vectors_df, model) < 1e-4
    min_cov_eigenvalue = np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[0]
    assert min_cov_eigenvalue != pytest.approx(stddevs[-1] ** 2, rel=0.5, abs=0)


def test_fit_is_numerically_stable_with_large_mean(spark):
    stddevs = np.array([3.0, 2.0, 2.0, 1.0])
    vectors_df = embeddings(spark, (make_vectors_with_stddevs(stddevs) + 1e9).tolist())

    model = fit_whitening(vectors_df)

    assert model.explained == pytest.approx(stddevs**2 / 18, rel=1e-6)
    assert identity_error(vectors_df, model.top(3)) < 1e-9


def test_drops_zero_variance_components(spark):
    low_rank_matrix = make_vectors_with_stddevs(np.array([2.0, 1.0, 0.0, 0.0]))
    vectors_df = embeddings(
        spark, [[*row, 7.0, 0.1] for row in low_rank_matrix.tolist()]
    )

    model = fit_whitening(vectors_df)

    assert model.variances == pytest.approx([4, 1], rel=1e-12)
    assert identity_error(vectors_df, model) < 1e-12


def test_skips_invalid_vectors_and_counts_duplicates(spark):
    invalid = [
        None,
        [],
        [1.0, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
        [1.0, 2.0, 3.0],
        [5.0],
    ]
    vectors_df = embeddings(spark, [[4.0, 1.0], *invalid, *[[0.0, 1.0]] * 3])

    model = fit_whitening(vectors_df)

    assert (model.count, model.sums) == (4, (4.0, 4.0))
    high = pytest.approx([math.sqrt(3)])
    low = pytest.approx([-1 / math.sqrt(3)])
    coordinates = evaluate(vectors_df, whitened(F.col("embedding"), model))
    assert coordinates == [high, *[None] * len(invalid), low, low, low]


@pytest.mark.parametrize(
    ("kind", "vectors"),
    [
        ("double", [[0.1, 2.0], [0.7, -1e-9], [3.3, 5.0]]),
        ("long", [[2**62 + 1, 0], [2**62 + 1, 2**40], [2**62 + 1, 7]]),
        ("double", [[0.5, 0.25]] * 2),
        ("double", []),
    ],
)
def test_reloaded_model_whitens_new_vectors_identically(spark, tmp_path, kind, vectors):
    schema = f"vec_id long, embedding array<{kind}>"
    fitted = fit_whitening(documents(spark, list(enumerate(vectors)), schema))

    fitted.save(spark, tmp_path / "fit")
    loaded = WhiteningModel.load(spark, tmp_path / "fit")

    new_vectors = np.random.default_rng(2).normal(size=(3, len(fitted.sums)))
    assert (loaded.count, loaded.sums) == (fitted.count, fitted.sums)
    assert np.array_equal(loaded.explained, fitted.explained)
    assert np.array_equal(loaded.apply(new_vectors), fitted.apply(new_vectors))


@pytest.mark.parametrize("vectors", [[], [None], [[0.5, 0.25]] * 3])
def test_query_is_empty_with_fewer_than_two_distinct_vectors(spark, tmp_path, vectors):
    embeddings(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")

    assert rows(queries.whitened_embeddings(spark, tmp_path)) == []


def test_query_deduplicates_before_fitting_and_nulls_unreliable_deviations(
    spark, tmp_path
):
    vectors = [[0.0, 0.0], [0.001, 0.0], [1e10, 0.0], [math.nan, 0.0], None]
    embeddings(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")

    actual = rows(queries.whitened_embeddings(spark, tmp_path))

    assert [row[:4] for row in actual] == [(n, 1, 2, None) for n in range(3)]
    assert [row[4] for row in actual] == pytest.approx([-1, -1, 1])


def test_query_matches_svd_of_full_dataset(spark, data_dir):
    stored = rows(
        queries.read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    matrix = np.floor(256 * np.array([vector for _, vector in stored]))
    unique = np.unique(matrix, axis=0)
    _, singular, components = np.linalg.svd(
        unique - unique.mean(axis=0), full_matrices=False
    )
    expected = (
        (matrix - unique.mean(axis=0))
        @ components[:4].T
        / singular[:4]
        * len(unique) ** 0.5
    )

    result = queries.whitened_embeddings(spark, data_dir).toArrow()

    actual = np.array(rows(result), float).reshape(len(stored), 4, -1)
    signs = np.sign(actual[0, :, 4] * expected[0])
    assert actual[:, :, 4] * signs == pytest.approx(expected, abs=1e-10)
    assert actual[0, :, 5] == pytest.approx(
        singular[:4] ** 2 / (singular @ singular), rel=1e-12
    )
    assert actual[:, :, 6].max() < 1e-12
    deviations = result.select(["vec_id", "n", "deviation"])
    distinct = deviations.group_by(deviations.column_names).aggregate([])
    assert_results_equal(distinct, run_sql(queries.EMBEDDING_DEVIATIONS_SQL, data_dir))
