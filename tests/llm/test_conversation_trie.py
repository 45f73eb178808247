"""Check the prefix trie against an in-memory reference. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketledger.llm import queries, tree_rollup
from marketledger.llm.conversation_trie import build_prefix_trie
from tests.llm.corpus import documents
from tests.results import assert_results_equal, make_df, rows, run_sql

SCHEMA = "conv_id long, turn long, role string, text string"
COUNT_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)


def make_turns_df(spark, conversations):
    turns = [
        (c, n, *turn)
        for c, messages in conversations.items()
        for n, turn in enumerate(messages)
    ]
    return documents(spark, random.Random(0).sample(turns, len(turns)), SCHEMA)


def brute_force(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, messages in sorted(conversations.items()):
        for depth in range(len(messages) + 1):
            ids_by_prefix[tuple(messages[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    leaf_counts = Counter()
    saved_tokens = Counter()
    node_stats = []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids = ids_by_prefix[node]
        leaf_counts[node] += not child_counts[node]
        if node:
            saved_tokens[node] += (len(ids) - 1) * len(node[-1][1])
            leaf_counts[node[:-1]] += leaf_counts[node]
            saved_tokens[node[:-1]] += saved_tokens[node]
        ending_ids = ",".join(str(c) for c in ids if len(conversations[c]) == len(node))
        node_key = ids[0], len(node), ids_by_prefix[node[:-1]][0] if node else None
        counts = len(ids), child_counts[node], leaf_counts[node], saved_tokens[node]
        node_stats.append(
            (*node_key, *counts, hashlib.sha256(ending_ids.encode()).hexdigest())
        )
    return sorted(node_stats)


def collect_trie_stats(trie):
    return rows(trie.with_ending_digests(), *COUNT_COLUMNS, "ends_sha256")


@pytest.mark.parametrize("band_height", [2, 3, 64])
def test_branching_trie_matches_brute_force_at_each_band_height(spark, band_height):
    rng = random.Random(band_height)
    conversations = {-7: []}
    choices = [
        ("user", "a"),
        ("use", "ra"),
        ("assistant", "a"),
        ("user", "é😀"),
        ("", ""),
    ]
    for conv_id in rng.sample(range(-20_000, 20_000, 2), 300):
        base_messages = rng.choice(list(conversations.values()))
        prefix = base_messages[
            : rng.randint(len(base_messages) // 2, len(base_messages))
        ]
        conversations[conv_id] = prefix + rng.choices(choices, k=rng.randint(0, 4))
    conv_ids = make_df(spark, [*conversations, None], "conv_id long")

    trie = build_prefix_trie(
        make_turns_df(spark, conversations), conv_ids, band_height=band_height
    )

    assert collect_trie_stats(trie) == brute_force(conversations)


def test_long_conversation_keeps_rollup_passes_and_rows_bounded(spark, monkeypatch):
    messages = [("user", f"turn {n % 7}") for n in range(3000)]
    conversations = {
        1: messages,
        2: messages[:1777] + messages[:9],
        3: messages[:512],
        4: messages[::-1][:40],
    }
    original = tree_rollup._with_band_ancestors
    max_ancestor_counts = []

    def record_ancestor_count(*args):
        ancestors_df = original(*args)
        max_ancestor_counts.append(
            ancestors_df.agg(F.max(F.size("ancestors"))).first()[0]
        )
        return ancestors_df

    monkeypatch.setattr(tree_rollup, "_with_band_ancestors", record_ancestor_count)

    assert collect_trie_stats(
        build_prefix_trie(make_turns_df(spark, conversations))
    ) == brute_force(conversations)
    assert max_ancestor_counts == [8, 8, 8, 5]


def test_ids_of_heavily_duplicated_conversation_are_hashed_in_order(spark):
    conversations = {
        conv_id: [("user", "Hello")] for conv_id in range(-9000, 20_000, 3)
    }

    assert collect_trie_stats(
        build_prefix_trie(make_turns_df(spark, conversations))
    ) == brute_force(conversations)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "x" * 500_000
    turns = [
        *[
            (1, 5, "user", long_text),
            (1, None, None, None),
            (2, 0, "", ""),
            (2, 1, "user", long_text),
        ],
        *[
            (3, 0, "", None),
            (3, 1, "user", long_text + "!"),
            (None, 0, "user", "nobody's"),
        ],
        *[(4, 0, "user", "twice")] * 2,
        *[
            (5, 0, "user", "p"),
            (5, 0, "user", "q"),
            (6, 0, "user", "q"),
            (6, 0, "user", "p"),
        ],
    ]
    turns_df = documents(spark, turns, SCHEMA)

    trie = build_prefix_trie(turns_df)

    assert rows(trie.nodes, *COUNT_COLUMNS) == [
        (1, 0, None, 6, 3, 4, 500_002),
        (1, 1, 1, 3, 2, 2, 500_000),
        (1, 2, 1, 2, 0, 1, 500_000),
        (3, 2, 1, 1, 0, 1, 0),
        (4, 1, 1, 1, 1, 1, 0),
        (4, 2, 4, 1, 0, 1, 0),
        (5, 1, 1, 2, 1, 1, 2),
        (5, 2, 5, 2, 0, 1, 1),
    ]
    texts = rows(
        trie.with_texts(turns_df).filter("conv_id = 1"), "depth", "role", "text"
    )
    assert texts == [(0, None, None), (1, "", ""), (2, "user", long_text)]
    assert collect_trie_stats(build_prefix_trie(documents(spark, [], SCHEMA))) == []


def test_saved_tokens_uses_custom_token_count_expression(spark):
    turns_df = make_turns_df(
        spark, {n: [("user", "three short words")] for n in range(5)}
    )

    trie = build_prefix_trie(turns_df, tokens=F.size(F.split("text", " ")))

    assert rows(trie.nodes, "depth", "saved_tokens") == [(0, 12), (1, 12)]


def test_query_matches_reference_sql(spark, data_dir):
    nodes = queries.conversation_prefixes(spark, data_dir)

    assert_results_equal(nodes, run_sql(queries.CONVERSATION_PREFIXES_SQL, data_dir))
