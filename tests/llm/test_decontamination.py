"""Tests for SimHash windows, the Hamming index and leak verification on synthetic benchmarks."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketledger.llm import decontamination, queries, simhash
from marketledger.llm.decontamination import (
    ContaminationConfig,
    compute_benchmark_overlap,
    drop_contaminated,
    find_benchmark_matches,
)
from marketledger.session import materialize
from tests.llm.corpus import documents, replace_words, prose
from tests.results import assert_results_equal, evaluate, make_df, rows


def benchmark(spark, items):
    return make_df(spark, items, "item_id long, text string")


def brute_force(docs, items):
    """Compute each leak's weighted Jaccard similarity by scanning all item-sized windows.

    Only document-item pairs that share a shingle are compared.
    """

    def tokenize(text):
        return tuple(re.findall(r"[^\W_]+", (text or "").upper()))

    def make_shingles(words, width):
        return [words[pos : pos + width] for pos in range(len(words) - width + 1)]

    items = {item_id: tokenize(text) for item_id, text in items.items()}
    item_shingles = {
        words: set(make_shingles(words, min(len(words), 5))) for words in items.values()
    }
    inverted_index = defaultdict(list)
    for words, shingle_set in item_shingles.items():
        for shingle in shingle_set:
            inverted_index[shingle].append(words)

    leaks = {}
    for doc_id, text in docs.items():
        max_similarity = Counter()
        for width in {min(len(words), 5) for words in item_shingles}:
            doc_shingles = make_shingles(tokenize(text), width)
            for words in {
                words
                for shingle in doc_shingles
                for words in inverted_index.get(shingle, ())
            }:
                weights = {
                    s: 1 / math.sqrt(len(inverted_index[s]))
                    for s in item_shingles[words]
                }
                window_size = len(words) - width + 1
                total_weight = sum(weights.values())
                for start in range(1 - window_size, len(doc_shingles)):
                    window = set(doc_shingles[max(start, 0) : start + window_size])
                    shared_weights = [
                        weights[shingle] for shingle in window & item_shingles[words]
                    ]
                    similarity = sum(shared_weights) / (
                        total_weight + len(window) - len(shared_weights)
                    )
                    max_similarity[words] = max(max_similarity[words], similarity)
        leaks |= {
            (doc_id, n): max_similarity[words]
            for n, words in items.items()
            if max_similarity[words] >= 0.5
        }
    return leaks


def test_fingerprint_bits_match_weighted_majority(spark):
    rng = random.Random(1)
    feature_rows = [
        (n, feature, rng.randint(1, 9)) for n in (1, 2, 700) for feature in range(n)
    ]
    features = make_df(
        spark, feature_rows + feature_rows[:50], "n int, feature long, weight long"
    )
    lane_hashes = F.array(
        *[F.xxhash64(F.lit(lane), "feature") for lane in range(simhash.LANES)]
    )
    hashed_rows = rows(features.withColumn("hashes", lane_hashes).distinct())

    def compute_majority_bit(n, lane, bit):
        votes = [
            w if hashes[lane] >> bit & 1 else -w
            for key, _, w, hashes in hashed_rows
            if key == n
        ]
        return sum(votes) > 0

    for n, fingerprint in rows(simhash.compute_fingerprints(features, ["n"])):
        positions = [divmod(pos, 64) for pos in range(simhash.BITS)]
        assert [fingerprint[lane] >> bit & 1 for lane, bit in positions] == [
            compute_majority_bit(n, *p) for p in positions
        ]


@pytest.mark.parametrize("radius", [3, 20, 63])
def test_fingerprints_within_hamming_radius_share_block_key(spark, radius):
    def split_into_lanes(bits):
        return [(bits >> 64 * lane) % 2**64 - 2**63 for lane in range(simhash.LANES)]

    rng = random.Random(radius)
    evenly_spaced_bits = range(0, simhash.BITS, simhash.BITS // radius)[:radius]
    bit_flips = [
        evenly_spaced_bits,
        *[rng.sample(range(simhash.BITS), radius) for _ in range(300)],
    ]
    pairs = [
        (x := rng.getrandbits(simhash.BITS), x ^ sum(1 << b for b in bits))
        for bits in bit_flips
    ]
    pairs_df = make_df(
        spark,
        [tuple(map(split_into_lanes, p)) for p in pairs],
        "x array<long>, y array<long>",
    )

    shares_block_key = F.arrays_overlap(
        simhash.block_keys("x", radius), simhash.block_keys("y", radius)
    )

    assert all(
        evaluate(pairs_df, shares_block_key & (simhash.distance("x", "y") == radius))
    )


@pytest.fixture
def plans(monkeypatch, capsys):
    """Provide a helper that returns the query plans of steps materialized since its last call."""

    def explain_and_materialize(df, **kwargs):
        return df.explain() or materialize(df, **kwargs)

    monkeypatch.setattr(decontamination, "materialize", explain_and_materialize)
    return lambda: capsys.readouterr().out


def test_detects_exact_copies_at_any_offset_without_python_udfs(spark, plans):
    items = [(length, prose(length, length)) for length in (5, 11, 12, 14, 59, 400)]
    contaminated = [
        (length, f"{prose(1000 + offset, offset)} {text}")
        for length, text in items
        for offset in (*range(5), 370, 400, 505)
    ]
    contaminated += [
        (length, f"{text} {prose(7000, 600)}") for length, text in contaminated
    ]
    docs = documents(
        spark, [*contaminated, *[(0, prose(n, 700)) for n in range(2000, 2020)]]
    )

    actual = rows(compute_benchmark_overlap(docs, benchmark(spark, items)))

    assert actual[:20] == [(0, False, 0, None, 0)] * 20
    assert actual[20:] == sorted(
        (length, True, 1, length, 1) for length, _ in contaminated
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plans())


def test_similarity_matches_brute_force_for_any_item_length(spark):
    rng, boilerplate = random.Random(0), prose(1, 12)
    lengths = [1, 2, 4, 5, 6, 9, 20, 60, 129, 130, 400, 1000]
    items = {n: " ".join(f"{word}{n}" for word in prose(n, n).split()) for n in lengths}
    items |= {2000 + n: f"{boilerplate} {prose(2000 + n, 15)}" for n in range(9)}
    items[3000] = "round and round " * 12
    excerpts = [boilerplate]
    for words in map(str.split, items.values()):
        text = " ".join(words)
        edit_pos = rng.randrange(len(words))
        excerpts += [
            text,
            replace_words(text, 1, len(words) // 20),
            replace_words(text, 2, len(words) // 4),
        ]
        excerpts += [
            " ".join(words[: len(words) * percent // 100]) for percent in (25, 50, 75)
        ]
        excerpts.append(
            " ".join([*words[:edit_pos], "put", "in", *words[edit_pos + 1 :]])
        )
    texts = [
        f"{prose(5000 + n, 20)} {excerpt} {prose(9000 + n, 300)}"
        for n, excerpt in enumerate(excerpts)
    ]
    texts += excerpts[::5]

    leaks = find_benchmark_matches(
        documents(spark, texts), benchmark(spark, items.items()), ContaminationConfig()
    )

    actual = {
        (doc["doc_id"], item_id): similarity for doc, item_id, similarity in rows(leaks)
    }
    expected = brute_force(dict(enumerate(texts)), items)
    assert actual == {leak: pytest.approx(expected.get(leak)) for leak in actual}
    assert len(actual) >= 0.97 * len(expected)
    assert {
        item_id for (_, item_id), similarity in actual.items() if similarity == 1
    } == set(items)


def test_large_benchmark_adds_no_scans_even_with_saturated_filter(
    spark, tmp_path, plans, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", 1000)
    items = [(n, prose(n, 12)) for n in range(20_000)]
    texts = [f"{prose(-1, 9)} {items[n][1]}" for n in (7, 19_999)] + [
        prose(30_000, 900)
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    scan_counts = []

    for benchmark_items in (items[7:8], items):
        actual = rows(
            compute_benchmark_overlap(docs, benchmark(spark, benchmark_items)),
            "doc_id",
            "item_id",
        )
        scan_counts.append(plans().count("struct<doc_id:bigint,text:string>"))

    assert actual == [(0, 7), (1, 19_999), (2, None)] and scan_counts == [2, 2]


def test_query_matches_brute_force(spark, data_dir):
    docs, items = (
        dict(rows(queries.read_table(spark, data_dir, table), key, "text"))
        for table, key in [("documents", "doc_id"), ("benchmark", "item_id")]
    )

    contaminated_df = queries.benchmark_contamination(spark, data_dir).filter(
        "contaminated"
    )

    expected = brute_force(docs, items)
    assert expected and rows(contaminated_df, "doc_id", "item_id", "similarity") == [
        (*leak, pytest.approx(similarity))
        for leak, similarity in sorted(expected.items())
    ]


def test_similarity_is_maximum_over_item_sized_windows(spark):
    prefix = prose(1, 10)
    items = [(n, f"{prefix} {prose(n, 50)}") for n in (2, 3)]
    texts = [
        f"{prose(n, n)} {replace_words(items[0][1], n, 1)} {prose(n + 1, 9)}"
        for n in range(10, 50)
    ]
    unrelated = [
        prefix * 3,
        " ".join(reversed(items[0][1].split())),
        replace_words(items[0][1], 0, 20),
    ]

    def make_shingles(words):
        return {tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)}

    def compute_max_similarity(text):
        item_shingles, other_shingles = (
            make_shingles(item.split()) for _, item in items
        )
        weights = {
            shingle: 1 / math.sqrt(2) for shingle in item_shingles & other_shingles
        }
        windows = [
            make_shingles(text.split()[pos : pos + 60])
            for pos in range(len(text.split()))
        ]
        return max(
            sum(weights.get(s, 1) for s in item_shingles & window)
            / sum(weights.get(s, 1) for s in item_shingles | window)
            for window in windows
        )

    result = compute_benchmark_overlap(
        documents(spark, texts + unrelated), benchmark(spark, items)
    )

    actual = dict(rows(result.filter("contaminated"), "doc_id", "similarity"))
    assert len(actual) >= 0.9 * len(texts) and max(actual) < len(texts)
    assert actual == {
        n: pytest.approx(compute_max_similarity(texts[n])) for n in actual
    }


def test_detects_truncated_copies(spark):
    items = [(n, prose(n, 40)) for n in range(100)]
    excerpts = [" ".join(text.split()[:30]) for _, text in items] * 3
    texts = [
        f"{prose(1000 + n, n)} {excerpt} {prose(2000 + n)}"
        for n, excerpt in enumerate(excerpts)
    ]

    actual = rows(
        compute_benchmark_overlap(documents(spark, texts), benchmark(spark, items))
    )

    assert sum(item_id == n % 100 for n, _, _, item_id, _ in actual) >= 0.99 * len(
        texts
    )


def test_handles_edge_case_documents_and_items(spark):
    item = f"Straße, {prose(1, 20)}."
    items = benchmark(
        spark, [(8, item), (7, item), (7, item), (1, None), (2, ""), (3, "a b c")]
    )
    contaminated = [
        (None, item),
        *[(1, item.upper())] * 2,
        (2, f"{prose(2, 60_000)} {item}"),
    ]
    clean = [(1, "a b d c"), (3, None), (4, ""), (None, prose(3))]
    docs = documents(spark, contaminated + clean)

    contaminated_df = compute_benchmark_overlap(docs, items).filter("contaminated")

    assert rows(contaminated_df, "doc_id", "n_items", "item_id") == [
        (n, 2, 7) for n, _ in contaminated
    ]
    assert_results_equal(drop_contaminated(docs, items), documents(spark, clean))
    assert_results_equal(drop_contaminated(docs, benchmark(spark, [])), docs)
    assert rows(compute_benchmark_overlap(documents(spark, []), items)) == []


def test_short_item_is_matched_unless_below_min_item_words(spark):
    docs = documents(spark, ["What is it?"])
    items = benchmark(spark, [(1, "what is it")])

    assert rows(compute_benchmark_overlap(docs, items), "similarity") == [(1,)]
    assert rows(
        compute_benchmark_overlap(docs, items, ContaminationConfig(min_item_words=4)),
        "n_items",
    ) == [(0,)]
