"""Build a prefix trie of conversations to measure shared prefixes and the tokens they save.

Each node is a distinct prefix of turns, and its *members* are the conversations that start with
that prefix. Its 128-bit key is derived from cumulative sums of turn hashes, where each turn is
hashed with its depth. The sums can be computed in blocks, which supports conversations of any
length. Member counts are aggregated before the shuffle, which avoids skew even when every
conversation has the same prefix. No text is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketledger.llm.documents import text_or_empty
from marketledger.llm.tree_rollup import compute_subtree_sums
from marketledger.llm.workers import prepare_workers
from marketledger.operators.skew import lookup, with_exclusive_running_totals
from marketledger.session import materialize, temporary_steps

# Four sums of 32-bit hashes. Each fits in a long for up to two billion turns.
_LANES = [f"lane_{number}" for number in range(4)]

# A conversation with more turns than this is summed in blocks instead of in one task.
MAX_SINGLE_PASS_TURNS = 2048

# Maximum number of ids per concatenated chunk, and of digests per output batch.
_ID_BATCH_SIZE = 4096


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes`` has one row per node; ``endings`` maps each ``conv_id`` to its terminal ``node``.

    Each node has its key ``node``, its ``parent`` key, the digest of its ``last_turn``, and:

    - ``conv_id`` and ``depth``: its smallest member id and turn count, which together identify it.
    - ``parent_conv_id``: the parent's ``conv_id``, null for the root.
    - ``n_convs``, ``n_children`` and ``n_leaves``: counts of members, children and subtree leaves.
    - ``saved_tokens``: tokens saved in its subtree if each shared turn is processed only once.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_texts(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn, null for the root."""
        turn_texts = turns.select(
            text_or_empty("role").alias("role"), text_or_empty().alias("text")
        )
        distinct_turns = turn_texts.withColumn(
            "last_turn", _turn_digest()
        ).dropDuplicates(["last_turn"])
        return lookup(self.nodes, distinct_turns, ["last_turn"], "left")

    def with_ending_digests(self) -> DataFrame:
        """Add ``ends_sha256``, a hash of the ascending, comma-joined ids that end at each node.

        SHA-256 is sequential, so the ids are sorted and concatenated in chunks across executors,
        and each node's chunks are then streamed through the task that hashes them.
        """
        ids = F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        )
        chunk_id = F.expr(f"conv_id DIV {_ID_BATCH_SIZE}").alias("piece")
        chunks = self.endings.groupBy("node", chunk_id).agg(
            ids.cast("binary").alias("ids")
        )
        digests = (
            chunks.repartition("node")
            .sortWithinPartitions("node", "piece")
            .mapInArrow(_compute_ending_digests, "node binary, ends_sha256 string")
        )
        return self.nodes.join(digests, "node", "left").fillna(
            hashlib.sha256().hexdigest(), ["ends_sha256"]
        )


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    tokens: Column | None = None,
    band_height: int = 8,
) -> PrefixTrie:
    """Build the trie from ``turns``, which has ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conv_ids`` may list additional conversations that have no turns and end at the root.
    ``tokens`` is the size of a turn and defaults to its text length in code points.
    ``band_height`` only affects how the subtree aggregation is split into steps.

    Turns are ordered by ``turn``, nulls first, with ties broken by digest for determinism. A
    duplicate row counts as an additional turn. A null role or text is treated as empty, and texts
    are compared without truncation. Rows with a null ``conv_id`` and any other columns are ignored.
    If there are no conversations, the trie is empty and has no root.
    """
    prepare_workers(turns.sparkSession)
    turn_size = (
        F.length(text_or_empty()) if tokens is None else F.coalesce(tokens, F.lit(0))
    )
    edges = _build_edges(turns, turn_size.cast("long"))

    id_dfs = [df.select("conv_id") for df in (edges, conv_ids) if df is not None]
    all_conv_ids = id_dfs[0].union(id_dfs[-1]).dropna().distinct()
    root_columns = {
        "depth": F.lit(0),
        "size": F.lit(0),
        "node": _node_key([F.lit(0)] * len(_LANES)),
    }
    paths = edges.unionByName(
        materialize(all_conv_ids).withColumns(root_columns), allowMissingColumns=True
    )

    nodes = _aggregate_nodes(paths)
    metrics = {
        "n_leaves": (F.col("n_children") == 0).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("size"),
    }
    tree_dfs = [
        df.withColumnRenamed("conv_id", "path")
        for df in (nodes.withColumns(metrics), paths)
    ]
    node_stats = nodes.join(
        compute_subtree_sums(*tree_dfs, list(metrics), band_height), "node"
    ).select(
        *["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *metrics],
        *["node", "parent", "last_turn"],
    )
    endings = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    return PrefixTrie(node_stats, endings)


def _build_edges(turns: DataFrame, turn_size: Column) -> DataFrame:
    """Build one edge per turn: ``conv_id``, ``depth``, digest, ``size``, parent and child keys."""
    with temporary_steps():
        hashed_turns = materialize(
            turns.filter(F.isnotnull("conv_id")).select(
                "conv_id",
                "turn",
                _turn_digest().alias("last_turn"),
                turn_size.alias("size"),
            )
        )
        turn_counts = hashed_turns.groupBy("conv_id").count()
        long_convs = materialize(
            turn_counts.filter(F.col("count") > MAX_SINGLE_PASS_TURNS)
        )
        if long_convs.isEmpty():
            return materialize(
                _build_edges_single_pass(hashed_turns), outlive_block=True
            )
        short_df, long_df = (
            lookup(hashed_turns, long_convs, ["conv_id"], how)
            for how in ("anti", "semi")
        )
        return materialize(
            _build_edges_single_pass(short_df).union(_build_edges_in_blocks(long_df)),
            outlive_block=True,
        )


def _build_edges_single_pass(hashed_turns: DataFrame) -> DataFrame:
    """Build edges for conversations of bounded length using a single shuffle."""
    turn_window = Window.partitionBy("conv_id").orderBy("turn", "last_turn")
    preceding_window = turn_window.orderBy("earlier").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def add_running_totals(df: DataFrame, amounts: dict[str, Column]) -> DataFrame:
        sums = {
            name: F.sum(amount).over(preceding_window)
            for name, amount in amounts.items()
        }
        return df.withColumns(sums).fillna(0, list(amounts))

    turn_index = F.row_number().over(turn_window).cast("long") - 1
    return _hash_turns_to_edges(
        hashed_turns.withColumn("earlier", turn_index), add_running_totals
    )


def _build_edges_in_blocks(hashed_turns: DataFrame) -> DataFrame:
    """Build edges for conversations of any length by range-partitioning their turns."""
    sort_keys = ["conv_id", "turn", "last_turn"]

    def add_running_totals(df: DataFrame, amounts: dict[str, Column]) -> DataFrame:
        return with_exclusive_running_totals(
            materialize(df), ["conv_id"], "block", ["place"], amounts
        )

    sorted_turns = hashed_turns.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    positions = {
        "block": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    return _hash_turns_to_edges(
        add_running_totals(sorted_turns.withColumns(positions), {"earlier": F.lit(1)}),
        add_running_totals,
    )


def _hash_turns_to_edges(
    indexed_turns: DataFrame, add_running_totals: Callable[..., DataFrame]
) -> DataFrame:
    """Convert turns indexed by ``earlier`` to edges, using exclusive running totals of hashes."""
    hashes = {
        lane: F.shiftrightunsigned(F.xxhash64(F.lit(lane), "earlier", "last_turn"), 32)
        for lane in _LANES
    }
    return add_running_totals(indexed_turns, hashes).select(
        "conv_id",
        (F.col("earlier") + 1).alias("depth"),
        "last_turn",
        "size",
        _node_key([F.col(lane) for lane in _LANES]).alias("parent"),
        _node_key(
            [F.col(lane) + turn_hash for lane, turn_hash in hashes.items()]
        ).alias("node"),
    )


def _aggregate_nodes(paths: DataFrame) -> DataFrame:
    """Return one row per node with its member count, child count and parent's ``conv_id``."""
    with temporary_steps():
        nodes = materialize(
            paths.groupBy("node", "parent", "depth", "last_turn").agg(
                F.min("conv_id").alias("conv_id"),
                F.count("*").alias("n_convs"),
                F.max("size").alias("size"),
            )
        )
        child_counts = nodes.groupBy("parent").count().toDF("node", "n_children")
        nodes_with_counts = nodes.join(child_counts, "node", "left").fillna(
            0, ["n_children"]
        )
        parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
        return materialize(
            nodes_with_counts.join(parents, "parent", "left"), outlive_block=True
        )


def _turn_digest() -> Column:
    role = text_or_empty("role")
    length_prefixed = F.concat(
        F.octet_length(role).cast("string"), F.lit(":"), role, text_or_empty()
    )
    return F.unhex(F.substring(F.sha2(length_prefixed, 256), 1, 32))


def _node_key(sums: list[Column]) -> Column:
    """Concatenate the low 32 bits of each sum. Adding ``2**32`` only preserves leading zeros."""
    return F.unhex(
        F.concat(*[F.substring(F.hex(total + 2**32), -8, 8) for total in sums])
    )


def _compute_ending_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[bytes, str]]:
        rows = (
            row
            for b in batches
            for row in zip(b["node"].to_pylist(), b["ids"].to_pylist())
        )
        for node, chunks in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(chunks)[1])
            for _, ids in chunks:
                digest.update(b"," + ids)
            yield node, digest.hexdigest()

    digests = iter_digests()
    while rows := list(islice(digests, _ID_BATCH_SIZE)):
        yield pa.record_batch(list(map(list, zip(*rows))), ["node", "ends_sha256"])
