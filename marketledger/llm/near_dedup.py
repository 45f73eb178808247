"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

Documents with identical shingle sets collapse into one *node*. Nodes whose signatures match in a
band share a *bucket* and are compared in bounded-size *tiles*: first by signature, then by full
shingle set for the remaining candidates. Text is fetched only for those candidates, and each tile
emits a spanning forest rather than every matching pair.

Buckets too large for one tile are split into blocks and processed in two passes. The intra-block
pass runs in linear time and merges a true duplicate cluster of any size. The inter-block pass
compares only nodes still in different components, and skips pairs in which both nodes have too
many unique shingles to match, such as pages generated from one template. Bucket size is not
capped, so the work is quadratic in the remaining nodes, although it runs in parallel.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.llm import minhash
from marketledger.llm.documents import (
    document_key,
    flag_possible_members,
    drop_documents,
)
from marketledger.llm.minhash import SimilarityConfig
from marketledger.llm.workers import map_texts, readable
from marketledger.operators.graphs import connected_components
from marketledger.operators.skew import lookup
from marketledger.session import materialize, temporary_steps

# Nodes per block. A long text counts as several nodes so that a block's texts fit in memory.
BLOCK_SIZE = 512
_SHINGLES_PER_NODE = 2048

# The first pass replicates 1 in N nodes to a second block to connect components across blocks.
_VISITOR_ODDS = 16

_BUCKET = ["band", "key"]
_TILE = [*_BUCKET, "first_block", "second_block"]


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest document id in the connected component, and that document is
    kept. Null or blank text has no shingles and never matches. Duplicate rows get the same result,
    and ``component_id`` is null only if the component has no non-null id. Texts are never
    truncated, and ``block_size`` only affects how the work is partitioned. Other columns are
    ignored, and empty input returns an empty result.
    """
    members = _assign_representatives(docs, similarity, block_size)
    return members.select(
        "doc.doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        F.col("doc.doc_id").eqNullSafe(F.col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` component, even if rows are duplicated."""
    with temporary_steps():
        members = _assign_representatives(docs, similarity, block_size)
        doc_counts = members.groupBy(
            "doc", F.expr("doc = keeper").alias("kept")
        ).count()
        duplicates = materialize(
            doc_counts.filter("count > 1 OR NOT kept"), outlive_block=True
        )
    keys_to_drop, keys_to_dedup = (
        duplicates.filter(condition).select("doc") for condition in ("NOT kept", "kept")
    )
    return drop_documents(docs, keys_to_drop, keys_to_dedup)


def _assign_representatives(
    docs: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return ``doc``, ``n_shingles`` and the component representative (``keeper``) for each row."""
    sketch = map_texts(
        partial(minhash.sketch, similarity), F.col("text"), minhash.SKETCH_TYPE
    )
    texts = docs.select(document_key().alias("doc"), "text")
    sketches = materialize(
        texts.select("doc", sketch.alias("sketch")).select("doc", "sketch.*")
    )
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(_first_document().alias("doc"), F.first("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    def find_component_merges(tiles: DataFrame) -> DataFrame:
        edges = _find_verified_edges(tiles, nodes, texts, similarity)
        return materialize(connected_components(edges).toDF("component", "merged"))

    members = _assign_lsh_buckets(nodes, block_size).withColumn(
        "component", F.col("node")
    )
    intra_block_merges = find_component_merges(_build_intra_block_tiles(members))
    unresolved = _filter_unresolved_buckets(
        materialize(
            _relabel_components(members.filter("blocks > 1"), intra_block_merges)
        )
    )
    grouped_members = materialize(
        _with_exclusion_groups(unresolved, nodes, texts, similarity)
    )
    inter_block_merges = find_component_merges(
        _tiles_between_blocks(grouped_members, block_size)
    )

    singletons = nodes.select("digest", "doc", F.col("node").alias("component"))
    labelled = materialize(
        _relabel_components(
            _relabel_components(singletons, intra_block_merges), inter_block_merges
        )
    )
    representatives = labelled.groupBy("component").agg(
        _first_document().alias("keeper")
    )
    representative_by_digest = lookup(labelled, representatives, ["component"]).select(
        "digest", "keeper"
    )
    return lookup(sketches, representative_by_digest, ["digest"], "left").select(
        "doc", "n_shingles", F.coalesce("keeper", "doc").alias("keeper")
    )


def _first_document() -> Column:
    return F.min(F.struct(F.isnull("doc.doc_id"), "doc")).doc


def _relabel_components(df: DataFrame, merges: DataFrame) -> DataFrame:
    joined = df.join(merges, "component", "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _assign_lsh_buckets(nodes: DataFrame, block_size: int) -> DataFrame:
    """Return the members of each multi-node LSH bucket, along with the bucket's block count."""
    load = F.ceil(F.col("n_shingles") / _SHINGLES_PER_NODE).alias("load")
    bands = nodes.select("node", load, F.posexplode("signature").alias(*_BUCKET))
    # Duplicates collide in many bands, so keep only the first of any buckets with identical members.
    buckets = (
        bands.groupBy(*_BUCKET)
        .agg(
            F.count("*").alias("members"),
            F.sum("load").alias("load"),
            F.bit_xor(F.xxhash64("node")).alias("roster"),
        )
        .filter("members > 1")
        .groupBy("roster", "members", "load")
        .agg(F.min("band").alias("band"), F.min_by("key", "band").alias("key"))
        .select(*_BUCKET, F.ceil(F.col("load") / block_size).alias("blocks"))
    )
    return materialize(bands.join(buckets, _BUCKET))


def _hash_to_block(blocks: Column, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("node", "band", F.lit(seed)), blocks)


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    blocks = F.col("blocks")
    primary = _hash_to_block(blocks)
    replica = _hash_to_block(blocks * _VISITOR_ODDS, seed=1)
    block_ids = F.array_distinct(
        F.array(primary, F.when(replica < blocks, replica).otherwise(primary))
    )
    return members.withColumn("block", F.explode(block_ids)).withColumns(
        {"first_block": F.col("block"), "second_block": F.col("block")}
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that still contain multiple components."""
    is_mixed = (F.min("component") < F.max("component")).alias("is_mixed")
    buckets = members.groupBy(*_BUCKET).agg(is_mixed).filter("is_mixed")
    return materialize(lookup(members, buckets, _BUCKET, "left_semi"))


def _with_exclusion_groups(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add an exclusion group id (``camp``). Nodes in the same group need not be compared.

    Nodes are grouped by component, except that all nodes failing a prefix filter share one group.
    These have too few shingles in common with other components to be the smaller set of a new edge.
    """
    if members.isEmpty():
        return members.withColumn("camp", F.col("component"))
    member_nodes = members.select("node", "component").distinct().join(nodes, "node")
    member_nodes = materialize(
        member_nodes.select("node", "component", "doc", "n_shingles")
    )
    shingle_array = map_texts(
        partial(minhash.shingle_lists, similarity), F.col("text"), "array<long>"
    )
    shingles = member_nodes.join(_lookup_texts(member_nodes, texts), "doc").select(
        "node",
        "component",
        "n_shingles",
        F.explode_outer(shingle_array).alias("shingle"),
    )
    shingles = materialize(shingles)

    is_common = (F.min("component") < F.max("component")).alias("is_common")
    common_shingles = shingles.groupBy("shingle").agg(is_common).filter("is_common")
    overlap_counts = (
        lookup(shingles, common_shingles, ["shingle"])
        .groupBy("node", "n_shingles")
        .count()
    )
    overlap = F.col("count")
    candidates = overlap_counts.filter(
        similarity.is_reached(overlap, 2 * F.col("n_shingles") - overlap)
    )
    joined = members.join(candidates.select("node", "count"), "node", "left")
    return joined.withColumn("camp", F.nvl2("count", "component", F.lit(-1))).drop(
        "count"
    )


def _lookup_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one (``doc``, ``text``) row per document in ``df``, allowing a few false positives."""
    matches = flag_possible_members(texts, df.select("doc"), "wanted").filter("wanted")
    return matches.dropDuplicates(["doc"]).select(
        "doc", readable(F.col("text")).alias("text")
    )


def _tiles_between_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles covering all node pairs in a bucket, except within its largest exclusion group.

    Blocks of nodes outside that group are numbered first, and each is paired with every block.
    """
    buckets = (
        members.groupBy(*_BUCKET, "camp")
        .agg(F.sum("load").alias("load"))
        .groupBy(*_BUCKET)
        .agg(
            F.max(F.struct("load", "camp")).camp.alias("main"),
            F.ceil(F.max("load") / block_size).alias("main_blocks"),
            F.ceil((F.sum("load") - F.max("load")) / block_size).alias("other_blocks"),
        )
        .filter("other_blocks > 0")
    )
    in_main_group = F.col("camp") == F.col("main")
    main_blocks = F.col("main_blocks")
    other_blocks = F.col("other_blocks")
    block = F.when(in_main_group, other_blocks + _hash_to_block(main_blocks)).otherwise(
        _hash_to_block(other_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_main_group, other_blocks).otherwise(other_blocks + main_blocks) - 1,
    )
    return (
        lookup(members, buckets, _BUCKET)
        .withColumn("block", block)
        .withColumn("partner", F.explode(paired_blocks))
        .withColumn("first_block", F.least("block", "partner"))
        .withColumn("second_block", F.greatest("block", "partner"))
    )


def _find_verified_edges(
    tiles: DataFrame, nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return pairs of components connected by a verified match in any tile."""
    tile_nodes = tiles.select(*_TILE, "block", "component", "node").join(
        nodes.select("node", "doc", "signature"), "node"
    )
    base_schema = (
        tile_nodes.select(*_TILE, "component", "doc").schema.toNullable().toDDL()
    )
    candidates = materialize(
        tile_nodes.groupBy(*_TILE).applyInArrow(
            lambda tile: _filter_tile_candidates(tile, similarity),
            f"{base_schema}, seat int, partners array<int>",
        )
    )
    if candidates.isEmpty():
        return candidates.selectExpr("component AS one", "component AS other")
    return (
        candidates.join(_lookup_texts(candidates, texts), "doc")
        .groupBy(*_TILE)
        .applyInArrow(
            lambda tile: _verify_tile_candidates(tile, similarity),
            "one long, other long",
        )
    )


def _filter_tile_candidates(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return the nodes in at least one candidate pair that passes the Bayesian test.

    ``seat`` is the node's row index in the tile; ``partners`` lists higher indices paired with it.
    """
    signatures = pc.list_flatten(tile["signature"]).to_numpy().reshape(len(tile), -1)
    component = tile["component"].to_numpy()
    block = tile["block"].to_numpy()
    pair_mask = component[:, None] != component
    if tile["first_block"][0] != tile["second_block"][0]:
        pair_mask &= block[:, None] != block
    left, right = np.nonzero(np.triu(pair_mask))

    # Evaluate each pair only in the first band where it collides.
    for band_keys in signatures.T[: tile["band"][0].as_py()]:
        differs = band_keys[left] != band_keys[right]
        left, right = left[differs], right[differs]
    left, right = minhash.filter_candidate_pairs(signatures, left, right, similarity)

    node_indices = np.flatnonzero(np.bincount(np.concatenate([left, right])))
    offsets = np.append(np.searchsorted(left, node_indices), len(left))
    adjacency_lists = pa.ListArray.from_arrays(
        offsets.astype(np.int32), right.astype(np.int32)
    )
    columns = {
        name: tile[name].take(node_indices) for name in (*_TILE, "component", "doc")
    }
    return pa.table(
        {
            **columns,
            "seat": pa.array(node_indices, pa.int32()),
            "partners": adjacency_lists,
        }
    )


def _verify_tile_candidates(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs already connected."""
    shingle_sets = list(
        minhash.compute_shingle_sets(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    unique_shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    shingle_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    in_current_set = np.zeros(len(unique_shingles), bool)

    node_indices = tile["seat"].to_numpy()
    row_by_node_index = np.zeros(node_indices.max() + 1, np.int64)
    row_by_node_index[node_indices] = np.arange(len(node_indices))
    component = tile["component"].to_numpy()
    merged = component.copy()

    for row, adjacent_indices in enumerate(tile["partners"].to_numpy()):
        candidates = row_by_node_index[adjacent_indices]
        candidates = candidates[merged[candidates] != merged[row]]
        if not len(candidates):
            continue
        in_current_set[shingle_sets[row]] = True
        hits = in_current_set[
            np.concatenate(
                [shingle_sets[candidate] for candidate in candidates.tolist()]
            )
        ]
        in_current_set[shingle_sets[row]] = False
        overlap = np.add.reduceat(
            hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        matches = candidates[
            similarity.is_reached(overlap, sizes[row] + sizes[candidates] - overlap)
        ]
        if len(matches):
            components_to_merge = merged[np.append(matches, row)]
            merged[np.isin(merged, components_to_merge)] = components_to_merge.min()

    is_relabelled = merged != component
    return pa.table({"one": component[is_relabelled], "other": merged[is_relabelled]})
