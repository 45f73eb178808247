"""Tests for source mixing: target sizes, epochs and weighted sampling."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketledger.llm import mixing, queries
from marketledger.llm.mixing import MixConfig, mix_sources, resample_documents
from tests.llm.corpus import documents, prose
from tests.results import assert_results_equal, rows, run_sql

SCHEMA = "doc_id long, text string, source string"


def test_redistributes_capped_source_shortfall_by_weight(spark):
    # Code point order assigns weights 5, 2, 1, 5 and 2. "Z" hits its cap immediately;
    # "é" does so only after the shortfall from "Z" is redistributed.
    sizes = {"Z": 10, "a": 300, "b": 300, "é": 290, None: 300}
    docs = [
        (n, prose(n, size), source) for n, (source, size) in enumerate(sizes.items())
    ]

    mixed_df = mix_sources(documents(spark, docs, SCHEMA), queries.TRAINING_MIX)

    assert rows(mixed_df, "doc_id", "source_size", "target", "taken") == [
        (0, 10, 20, 20),
        (1, 300, pytest.approx(480), 600),
        (2, 300, pytest.approx(240), 300),
        (3, 290, 580, 580),
        (4, 300, pytest.approx(480), 600),
    ]


def test_samples_full_epochs_then_documents_with_lowest_keys(spark):
    input_rows = [
        (n, prose(n, 1 + n % 9), "hot" if n % 4 else "cold") for n in range(800)
    ]
    docs_df = documents(spark, input_rows, SCHEMA)
    config = MixConfig({"hot": 9, "cold": 1}, budget=1.1, seed=5)

    mixed_rows = rows(
        mix_sources(docs_df.repartition(5), config),
        "doc_id",
        "source_size",
        "target",
        "copies",
    )

    cumulative_sizes = Counter()
    keyed_df = docs_df.select(
        "doc_id", "source", *mixing._sampling_columns(config, None)
    )
    for _, doc_id, source, size in rows(keyed_df, "key", "doc_id", "source", "size"):
        _, source_size, target, copies = mixed_rows[doc_id]
        epochs, remainder = divmod(target, source_size)
        assert copies == epochs + (cumulative_sizes[source] + size / 2 < remainder)
        cumulative_sizes[source] += size
    assert {copies for *_, copies in mixed_rows} == {0, 1, 2}


def test_samples_documents_in_proportion_to_quality(spark):
    docs_df = documents(spark, [(n, "word", "s") for n in range(6000)], SCHEMA)
    quality = F.lit([1.0, 3.0, 0.0, -1.0, math.nan, None])[
        (F.col("doc_id") % 6).cast("int")
    ]

    sampled_df = mix_sources(docs_df, MixConfig([1], budget=0.1), quality).filter(
        "copies = 1"
    )

    sample_counts = Counter(doc_id % 6 for (doc_id,) in rows(sampled_df, "doc_id"))
    assert sample_counts.total() == sample_counts[0] + sample_counts[1] == 600
    rates = [-math.log(1 - sample_counts[group] / 1000) for group in (0, 1)]
    assert rates[1] / rates[0] == pytest.approx(3, rel=0.25)


def test_upsamples_edge_case_rows_and_preserves_columns(spark):
    input_rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, None, None),
        (2, "w " * 300_000, "s"),
    ]
    docs_df = documents(
        spark, [*input_rows, (3, "", "wordless"), (4, "a", "unlisted")], SCHEMA
    )
    config = MixConfig({None: 1, "s": 1, "wordless": 1}, budget=9)

    assert_results_equal(
        resample_documents(docs_df, config), documents(spark, input_rows * 2, SCHEMA)
    )
    assert rows(mix_sources(documents(spark, [], SCHEMA), queries.TRAINING_MIX)) == []


def test_query_source_totals_are_within_half_a_document_of_target(spark, data_dir):
    mixed_table = queries.source_mix(spark, data_dir).toArrow()

    sizes = mixed_table.select(["doc_id", "size", "source_size"])
    assert_results_equal(sizes, run_sql(queries.SOURCE_SIZES_SQL, data_dir))
    by_source = defaultdict(list)
    for source, target, size, sampled_size in rows(
        mixed_table, "source", "target", "size", "taken"
    ):
        by_source[source, target].append((size, sampled_size))
        assert sampled_size <= 2 * size
    for (_, target), doc_sizes in by_source.items():
        assert (
            abs(sum(sampled_size for _, sampled_size in doc_sizes) - target)
            <= max(doc_sizes)[0] / 2
        )
    total = sum(size for (size,) in rows(mixed_table, "size"))
    assert sum(target for _, target in by_source) == pytest.approx(1.5 * total)
