"""Tests for near-duplicate detection against an all-pairs baseline, and for Bayesian pruning."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from marketledger.llm import minhash, near_dedup, queries
from marketledger.llm.minhash import SimilarityConfig
from marketledger.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import documents, replace_words, prose
from tests.results import assert_results_equal, rows

SIMILARITY = SimilarityConfig(threshold=0.85)


def brute_force(texts):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    component_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 85 * len(left | right):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return [
        (n, len(shingle_sets[n]), component_id, component_id == n)
        for n, component_id in enumerate(component_ids)
    ]


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{n}" for n in range(start, end))


@pytest.mark.parametrize("block_size", [512, 6])
def test_connected_components_match_brute_force(spark, block_size):
    near_duplicates = [replace_words(prose(1, 150), n, 1 + n % 3) for n in range(120)]
    chain = [make_numbered_words("c", 6 * n, 6 * n + 100) for n in range(15)]
    # Sharing 85 of 100 shingles meets the Jaccard threshold; sharing 84 does not.
    borderline = [make_numbered_words("a", 0, 104), make_numbered_words("a", 0, 89)]
    borderline += [make_numbered_words("b", 0, 104), make_numbered_words("b", 0, 88)]
    short_texts = [
        "one two",
        "ONE\ttwo ",
        "two one",
        "É",
        "é",
        "one\xa0two",
        "",
        " ",
        None,
        None,
    ]
    texts = [
        *near_duplicates,
        *[prose(1, 150)] * 3,
        *chain,
        *borderline,
        *short_texts,
        *map(prose, range(5, 25)),
    ]
    random.Random(0).shuffle(texts)

    result_df = find_near_duplicates(
        documents(spark, texts).repartition(3), SIMILARITY, block_size
    )

    assert rows(result_df) == brute_force(texts)


def test_keeps_one_row_per_component_with_duplicate_rows_and_ids(spark):
    long_text = prose(1, 150_000)
    expected_rows = [
        (1, long_text),
        (1, prose(2)),
        (None, prose(3)),
        (5, None),
        (6, None),
    ]
    duplicates = [(1, long_text), (2, f"{long_text} more"), (None, prose(2))]

    assert_results_equal(
        drop_near_duplicates(documents(spark, duplicates + expected_rows)),
        documents(spark, expected_rows),
    )
    assert rows(find_near_duplicates(documents(spark, []))) == []


def test_avoids_all_pairs_comparison_for_pages_sharing_a_template(spark, monkeypatch):
    original_tiles_between_blocks = near_dedup._tiles_between_blocks
    tile_row_counts = []

    def spy_tiles_between_blocks(*args):
        tiles_df = original_tiles_between_blocks(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_dedup, "_tiles_between_blocks", spy_tiles_between_blocks)
    for count in (250, 500):
        texts = [
            f"{make_numbered_words('t', 0, 170)} {make_numbered_words(f'own{n}-', 0, 30)}"
            for n in range(count)
        ]
        texts += [replace_words(texts[n], n, 2) for n in range(3)] + [
            make_numbered_words("t", 0, 150)
        ]
        assert rows(
            find_near_duplicates(documents(spark, texts), SIMILARITY, 8)
        ) == brute_force(texts)

    assert 0 < tile_row_counts[1] < 2.3 * tile_row_counts[0]


def test_query_matches_brute_force(spark, data_dir):
    ids, texts = zip(
        *rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    )

    assert rows(queries.near_copies(spark, data_dir)) == [
        (ids[n], size, ids[component_id], is_representative)
        for n, size, component_id, is_representative in brute_force(texts)
    ]


def test_bayesian_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    def count_retained_pairs(shared_shingles):
        texts = [
            make_numbered_words(f"w{n}-", 0, size + 4)
            for n in range(300)
            for size in (100, shared_shingles)
        ]
        signatures = (
            minhash.sketch(SIMILARITY, pa.array(texts)).field("signature").to_pylist()
        )
        left = np.arange(0, len(texts), 2)
        return len(
            minhash.filter_candidate_pairs(
                np.array(signatures), left, left + 1, SIMILARITY
            )[0]
        )

    assert (count_retained_pairs(85), count_retained_pairs(60)) == (300, 0)


def test_lower_miss_probability_uses_more_bands_and_prunes_later():
    high_miss_config = SimilarityConfig(threshold=0.85, miss_probability=0.01)

    assert (1 - 0.85**8) ** SIMILARITY.bands <= SIMILARITY.miss_probability
    assert high_miss_config.bands < SIMILARITY.bands
    assert (
        minhash.matches_needed(high_miss_config)[0]
        > minhash.matches_needed(SIMILARITY)[0]
        > 0
    )
