"""Tests for exact deduplication and the prefilter that avoids fully hashing unique texts."""

from pyspark.sql import functions as F

from marketledger.llm import exact_dedup, queries
from marketledger.llm.documents import flag_possible_members
from marketledger.llm.exact_dedup import find_exact_duplicates
from marketledger.session import materialize
from tests.llm.corpus import documents
from tests.results import assert_results_equal, rows, run_sql


def test_distinguishes_texts_by_length_prefix_or_last_byte(spark):
    long_text = "é" * 1_000_000
    texts = [
        "abc",
        "abc ",
        "ABC",
        "abc",
        long_text + "x",
        long_text + "y",
        long_text + "x",
        None,
        "",
    ]

    assert rows(find_exact_duplicates(documents(spark, texts))) == [
        (0, 3, 2, False),
        (1, 1, 1, True),
        (2, 2, 1, True),
        (3, 3, 2, True),
        (4, 6, 2, False),
        (5, 5, 1, True),
        (6, 6, 2, True),
        (7, 8, 2, False),
        (8, 8, 2, True),
    ]


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, "a"), (1, "b"), (None, "cc")])

    assert rows(find_exact_duplicates(docs)) == [
        (None, None, 1, True),
        (None, 1, 3, False),
        (1, 1, 1, True),
        (1, 1, 3, True),
        (1, 1, 3, True),
    ]
    assert rows(find_exact_duplicates(documents(spark, []))) == []


def test_computes_full_hash_only_for_candidate_duplicates(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    texts = ["own length", "ab-1", "cd-1", "ef-1", "ef-2"]

    find_exact_duplicates(documents(spark, texts), prefix_bytes=2)

    assert rows(materialized_dfs[-1].filter(F.isnotnull("full_hash")), "doc_id") == [
        (3,),
        (4,),
    ]


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    flagged_df = flag_possible_members(
        spark.range(50_000), spark.range(0, 50_000, 10), "flag"
    )

    flag_rates = dict(
        rows(flagged_df.groupBy(F.expr("id % 10 = 0")).agg(F.expr("avg(int(flag))")))
    )

    assert flag_rates[True] == 1 and flag_rates[False] < 0.05


def test_query_matches_reference_sql(spark, data_dir):
    assert_results_equal(
        queries.exact_copies(spark, data_dir),
        run_sql(queries.EXACT_COPIES_SQL, data_dir),
    )
