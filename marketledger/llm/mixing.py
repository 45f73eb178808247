"""Mix sources to target weights using weighted sampling without replacement.

Each source's target is first filled with complete epochs. To sample the remainder, each document
gets an exponential sampling key divided by its quality weight (Efraimidis and Spirakis, 2006).
Documents are then selected in key order until their cumulative size reaches the target.

The sampling plan reduces to an epoch count and a cutoff key per source, so applying it does not
shuffle text. No source is sorted in a single task, and sources are never collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketledger.llm.documents import text_or_empty
from marketledger.llm.words import WORD_PATTERN
from marketledger.operators.skew import with_exclusive_running_totals
from marketledger.session import materialize

# Clamp quality weights to this range so that every sampling key is finite and positive.
_LOWEST_QUALITY, _HIGHEST_QUALITY = 1e-9, 1e9


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    cycled over the sources in code point order, nulls last. The total word budget is ``budget``
    times the corpus word count. Each source is capped at ``max_epochs`` times its own word count,
    and any shortfall is redistributed to the other sources in proportion to their weights.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "a mix needs weights, and none of its numbers may be negative"
            )


def plain_text_ratio() -> Column:
    """Return a cheap quality weight that is 1 for plain prose and decreases with symbol density."""
    symbol_count = F.regexp_count(text_or_empty(), F.lit(r"[^\p{L}\s.,\p{N}]+"))
    return 1 / (1 + 50.0 * symbol_count / (F.octet_length(text_or_empty()) + 1.0))


def mix_sources(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Return doc_id, size, source_size, target, taken, source and copies for each input row.

    ``size`` is the word count and ``taken`` is ``size * copies``. Documents are never split, so a
    source deviates from its target by at most half a document. ``quality`` is an expression over
    ``docs``; documents with a null, NaN or non-positive quality are sampled last.

    A null source is treated as a separate source, and null text has zero words. Rows with the same
    id, text and quality share a key and are sampled as a unit. Other columns are ignored, and
    empty input returns an empty result. Long texts are never truncated.
    """
    keyed_docs = materialize(docs.select("doc_id", *_sampling_columns(config, quality)))
    return _with_copy_counts(
        keyed_docs, _build_sampling_plan(keyed_docs, config)
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "origin.source",
        "copies",
    )


def resample_documents(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Repeat each row of ``docs`` according to its copy count from :func:`mix_sources`."""
    keyed_docs = docs.select(
        F.struct("*").alias("row"), *_sampling_columns(config, quality)
    )
    plan = _build_sampling_plan(materialize(keyed_docs.drop("row")), config)
    repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return _with_copy_counts(keyed_docs, plan).select("row", repeats).select("row.*")


def _sampling_columns(config: MixConfig, quality: Column | None) -> list[Column]:
    """Return the source (wrapped in a struct for null-safe joins), size and sampling key."""
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", text_or_empty()), 12
    )
    exponential = -F.log((hash_bits + 0.5) / float(1 << 52))
    raw_weight = F.nanvl(
        (F.lit(1) if quality is None else quality).cast("double"), F.lit(0.0)
    )
    weight = F.least(
        F.greatest(raw_weight, F.lit(_LOWEST_QUALITY)), F.lit(_HIGHEST_QUALITY)
    )
    return [
        F.struct(F.isnull("source").alias("is_null"), "source").alias("origin"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        (exponential / weight).alias("key"),
    ]


def _with_copy_counts(keyed_docs: DataFrame, plan: DataFrame) -> DataFrame:
    is_sampled = F.expr("(key < last_key OR (key = last_key AND takes_last)) IS TRUE")
    return keyed_docs.join(plan, "origin").withColumn(
        "copies", F.col("epochs") + is_sampled.cast("long")
    )


def _build_sampling_plan(keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target, complete epoch count and partial-epoch cutoff key."""
    source_sizes = keyed_docs.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = (
        _with_targets(materialize(_with_weights(source_sizes, config)), config)
        .withColumn("epochs", epochs)
        .withColumn("remainder", F.expr("target - epochs * source_size"))
    )
    plan = sources.join(
        _find_cutoff_keys(keyed_docs, sources.filter("remainder > 0")), "origin", "left"
    )
    return materialize(plan.drop("documents", "weight", "remainder"))


def _find_cutoff_keys(keyed_docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Find each source's cutoff key and whether including it gets closer to the target.

    The prefix sum runs over coarse key ranges, then over finer ranges within the one that reaches
    the remainder, and finally over individual keys. The density of log(key) is below 1/e for any
    weights, so the rows sorted per pass scale with the cube root of the source's document count.
    """
    key = F.col("key")
    window = Window.partitionBy("origin").orderBy("low")
    key_ranges = [
        F.floor(F.log(key) * F.pow(F.cbrt("documents") / 2, power)) for power in (1, 2)
    ]
    # Invariant: all keys below ``low`` are sampled, and the cutoff is between ``low`` and ``high``.
    bounds = sources.withColumns({"low": F.lit(0.0), "high": F.lit(math.inf)})
    for key_range in (*key_ranges, key):
        range_totals = (
            keyed_docs.join(bounds, "origin")
            .filter(key.between(F.col("low"), F.col("high")))
            .groupBy("origin", "documents", "remainder", key_range.alias("range"))
            .agg(
                F.min(key).alias("low"),
                F.max(key).alias("high"),
                F.sum("size").alias("words"),
            )
        )
        remaining = F.col("remainder") - (F.sum("words").over(window) - F.col("words"))
        cutoff_ranges = range_totals.withColumn("remainder", remaining).filter(
            "0 < remainder AND remainder <= words"
        )
        bounds = materialize(cutoff_ranges)
    return bounds.selectExpr(
        "origin", "low AS last_key", "words / 2 < remainder AS takes_last"
    )


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        weight_rows = [
            (source, float(weight)) for source, weight in config.weights.items()
        ]
        weights = sources.sparkSession.createDataFrame(
            weight_rows, "listed string, weight double"
        )
        joined = sources.join(
            weights, F.col("origin.source").eqNullSafe(weights.listed), "left"
        )
        return joined.drop("listed").fillna({"weight": 0.0})

    partitioned = materialize(
        sources.repartitionByRange("origin").withColumns(
            {"range": F.spark_partition_id(), "corpus": F.lit(0)}
        )
    )
    ranked = with_exclusive_running_totals(
        partitioned, ["corpus"], "range", ["origin"], {"rank": F.lit(1)}
    )
    weight_cycle = F.lit([float(weight) for weight in config.weights])
    weight = weight_cycle[(F.col("rank") % len(config.weights)).cast("int")]
    return ranked.select(*sources.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new source is capped."""
    max_words = F.col("source_size") * float(config.max_epochs)
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * words_per_weight >= max_words
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_words).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, max_words)
            )
        words_per_weight = max(
            words_per_weight,
            (config.budget * total_words - capped_words) / uncapped_weight,
        )
        prev_num_capped = num_capped
