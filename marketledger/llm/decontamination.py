"""Finding benchmark items inside documents, with DataFrame functions only.

1. Windows of a document that are as long as an item get a SimHash of their weighted shingles.
2. An index of the items' fingerprint blocks yields every item within a Hamming radius of a window.
3. The weighted Jaccard similarity to the whole item is computed exactly for each window around
   that one, and the best decides.

A window that reaches the threshold must hold one of its item's rarest shingles, the *seeds*. So
only the windows that line up with a seed are fingerprinted. The corpus is split into words once,
however large the benchmark is, and meets the seeds through a Bloom filter of bounded size. After
that, only positions and the words of the documents with a seed are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketledger.llm import simhash
from marketledger.llm.documents import (
    document_key,
    flag_possible_members,
    text_or_empty,
    drop_documents,
)
from marketledger.operators.skew import lookup
from marketledger.session import materialize, temporary_steps

# Weights are whole multiples of one part in this many, so that their sums are exact.
_UNIT = 10**9

# The Bloom filter is broadcast in at most so many 64-bit words. A seed sets five bits of one word.
_MAX_FILTER_WORDS = 1 << 21
_SEED_BITS = " | ".join(
    f"shiftleft(1L, int((shingle >>> {n}) & 63))" for n in range(34, 64, 6)
)

_WINDOW = ["doc", "length", "start"]
_REGION = ["doc", "passage", "first", "last"]


@dataclass(frozen=True)
class ContaminationConfig:
    """What counts as a leak, and how it is searched for.

    Every item within ``radius`` of a window's 512 bits is verified, and so is any within three
    times that which the index turns up anyway. With the defaults, that is 99% of the windows right
    at the threshold. Items of fewer than ``min_item_words`` words are not searched for.
    """

    threshold: float = 0.5
    shingle_words: int = 5
    radius: int = 63
    min_item_words: int = 1

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 <= self.radius < simhash.BITS):
            raise ValueError(
                f"the threshold must be in (0, 1] and the radius below {simhash.BITS}"
            )
        if min(self.shingle_words, self.min_item_words) < 1:
            raise ValueError("shingles and items need at least one word")


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Per row: doc_id, contaminated, n_items found, and item_id and similarity of the closest.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters and digits, in any case.
    Similarity is that of a whole item, however long, to the best window of as many words, which may
    overhang the text's ends. An item with fewer words than a shingle is one shingle. Texts of any
    length are searched whole, and null or empty texts and items match nothing.

    Of equally close items, the one with the smallest id is named. A clean document has a null item
    and similarity 0. Repeated rows get the same answer, other columns are ignored, and without
    items every document is clean.
    """
    closest = F.min(F.struct((-F.col("similarity")).alias("rank"), "item_id"))
    leaks = (
        find_benchmark_matches(docs, benchmark, search)
        .groupBy("doc")
        .agg(
            F.count("*").alias("n_items"),
            closest.item_id.alias("item_id"),
            F.max("similarity").alias("similarity"),
        )
    )
    return lookup(
        docs.select(document_key().alias("doc")), leaks, ["doc"], "left"
    ).select(
        "doc.doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """The rows of ``docs`` that :func:`benchmark_overlap` finds clean."""
    return drop_documents(
        docs, find_benchmark_matches(docs, benchmark, search).select("doc")
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, search: ContaminationConfig
) -> DataFrame:
    """``doc``, ``item_id`` and the best ``similarity``, for each item found in a document."""
    texts = docs.select(document_key().alias("doc"), "text")
    with temporary_steps():
        items = materialize(
            benchmark.select("item_id", _tokenize_words().alias("words"))
        )
        items = items.withColumns(
            {"passage": F.xxhash64("words"), "length": F.size("words")}
        )
        shingles = _compute_shingle_weights(
            items.filter(F.col("length") >= search.min_item_words), search
        )
        windows = materialize(
            _find_seed_windows(texts, _select_seed_shingles(shingles, search), search)
        )

        suspects = flag_possible_members(
            texts, windows.select("doc"), "suspect"
        ).filter("suspect")
        words = materialize(
            suspects.dropDuplicates(["doc"]).select(
                "doc", _tokenize_words().alias("words")
            )
        )
        candidates = materialize(_find_candidates(windows, words, shingles, search))
        matches = _compute_max_similarities(candidates, words, shingles, search)
        named = matches.filter(F.col("similarity") >= search.threshold).join(
            items, "passage"
        )
        best = named.groupBy("doc", "item_id").agg(
            F.max("similarity").alias("similarity")
        )
        return materialize(best, outlive_block=True)


def _tokenize_words() -> Column:
    # Upper case, unlike lower case, also makes "ß" equal to "SS".
    return F.regexp_extract_all(
        F.upper(text_or_empty()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _shingle_width(search: ContaminationConfig) -> Column:
    """The words in a shingle of an item or window of some ``length``."""
    return F.least("length", F.lit(search.shingle_words))


def _explode_shingles(
    rows: DataFrame, width: Column, first: Column, count: Column
) -> DataFrame:
    """One row with ``at`` and ``shingle`` for each shingle within ``count`` words from ``first``.

    Generated code hands ``words`` from step to step without copying it, until it is dropped here.
    """
    start = F.greatest(first, F.lit(0))
    last = F.least(first + count, F.size("words")) - width
    places = rows.withColumn(
        "at", F.explode(F.when(start <= last, F.sequence(start, last)))
    )
    shingle = F.xxhash64(F.slice("words", F.col("at") + 1, width))
    return places.withColumn("shingle", shingle).drop("words")


def _compute_shingle_weights(
    items: DataFrame, search: ContaminationConfig
) -> DataFrame:
    """Each passage's distinct shingles, with their ``weight`` and the passage's ``total``.

    Items with the same words are one passage. A shingle that n passages share weighs
    ``1 / sqrt(n)``, so that a benchmark's stock phrases prove little. One that an item lacks
    weighs 1. ``rest`` is the weight of a shingle and of all the less rare ones.
    """
    passages = items.select("passage", "length", "words").distinct()
    shingles = (
        _explode_shingles(passages, _shingle_width(search), F.lit(0), F.col("length"))
        .groupBy("passage", "length", "shingle")
        .agg(F.min("at").alias("offset"))
    )
    weight = F.round(_UNIT / F.sqrt(F.count("*"))).cast("long").alias("weight")
    passage = Window.partitionBy("passage")
    sums = {"total": passage, "rest": passage.orderBy("weight", "shingle")}
    weighted = lookup(shingles, shingles.groupBy("shingle").agg(weight), ["shingle"])
    return materialize(
        weighted.withColumns({n: F.sum("weight").over(w) for n, w in sums.items()})
    )


def _select_seed_shingles(
    shingles: DataFrame, search: ContaminationConfig
) -> DataFrame:
    """Where each passage has its rarest shingles. The others weigh too little for a leak."""
    is_seed = F.col("rest") / F.col("total") >= search.threshold
    return materialize(
        shingles.filter(is_seed).select("shingle", "length", "offset").distinct()
    )


def _find_seed_windows(
    texts: DataFrame, seeds: DataFrame, search: ContaminationConfig
) -> DataFrame:
    """``doc``, ``length`` and ``start`` of each window that has a seed where an item has it."""
    count, widths = seeds.agg(
        F.count("*"), F.collect_set(_shingle_width(search))
    ).first()
    word = F.pmod("shingle", F.lit(min(4 * count + 1, _MAX_FILTER_WORDS))).alias("word")
    mask = F.expr(_SEED_BITS)
    bloom_filter = seeds.groupBy(word).agg(F.bit_or(mask).alias("bits"))

    split = texts.select("doc", _tokenize_words().alias("words"))
    by_width = split.withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
    hits = (
        _explode_shingles(by_width, F.col("width"), F.lit(0), F.size("words"))
        .select("doc", "at", "shingle", word)
        .join(F.broadcast(bloom_filter), "word")
        .filter(F.col("bits").bitwiseAND(mask) == mask)
        .join(seeds, "shingle")
    )
    return hits.selectExpr("doc", "length", "at - offset AS start").distinct()


def _join_document_words(rows: DataFrame, words: DataFrame) -> DataFrame:
    """Add the document's ``words``, which are joined once for all its rows."""
    listed = F.collect_list(F.struct(*rows.drop("doc").columns)).alias("listed")
    joined = rows.groupBy("doc").agg(listed).join(words, "doc")
    return joined.select("doc", "words", F.inline("listed"))


def _find_candidates(
    windows: DataFrame,
    words: DataFrame,
    shingles: DataFrame,
    search: ContaminationConfig,
) -> DataFrame:
    """Each window with the passages of its length whose fingerprints are near its own."""
    weights = shingles.select("shingle", "weight").distinct()
    span = F.col("start"), F.col("length")
    seen = _explode_shingles(
        _join_document_words(windows, words), _shingle_width(search), *span
    )
    features = lookup(seen, weights, ["shingle"], "left").fillna(_UNIT, ["weight"])
    own, theirs = (
        materialize(
            simhash.compute_fingerprints(
                rows.withColumnRenamed("shingle", "feature"), key
            )
        )
        for rows, key in [
            (features, _WINDOW),
            (shingles, ["passage", "length", "total"]),
        ]
    )

    def blocks(rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "block", F.explode(simhash.block_keys("simhash", search.radius))
        )

    # However many documents have the same window, its fingerprint is looked up once.
    searched = ["length", "simhash"]
    near = (
        blocks(own.select(*searched).distinct())
        .join(blocks(theirs).withColumnRenamed("simhash", "known"), ["length", "block"])
        .filter(simhash.distance("simhash", "known") <= 3 * search.radius)
        .select(*searched, "passage", "total")
    )
    return own.join(near.distinct(), searched).drop("simhash")


def _compute_max_similarities(
    candidates: DataFrame,
    words: DataFrame,
    shingles: DataFrame,
    search: ContaminationConfig,
) -> DataFrame:
    """``doc``, ``passage`` and the ``similarity`` of the best window around any candidate.

    A shingle counts for the windows in which it is the first of its kind, and their starts form a
    range. So one running sum over the ends of these ranges gives the similarity of every window.
    """
    length = F.col("length")
    width = _shingle_width(search)
    cell = F.col("start") - F.pmod("start", length)
    margin = F.shiftright(length, 1)
    starts = {"first": cell - margin, "last": cell + length + margin}
    regions = _join_document_words(
        candidates.withColumns(starts).drop("start").distinct(), words
    )
    seen = _explode_shingles(
        regions, width, F.col("first"), F.expr("last - first + length")
    )
    weights = shingles.select("passage", "shingle", "weight")
    weighed = seen.join(weights, ["passage", "shingle"], "left")

    previous = F.lag("at").over(Window.partitionBy(*_REGION, "shingle").orderBy("at"))
    enters = F.greatest(previous + 1, F.col("at") + width - length, "first")
    steps = (
        weighed.repartition(*_REGION)
        .withColumn("enters", enters)
        .selectExpr("*", "stack(2, enters, 1, at + 1, -1) AS (start, sign)")
        .filter("start <= last")
    )
    so_far = Window.partitionBy(*_REGION).orderBy("start")
    shared = F.sum(F.expr("sign * coalesce(weight, 0)")).over(so_far)
    foreign = F.sum(F.expr(f"sign * if(weight IS NULL, {_UNIT}L, 0)")).over(so_far)
    similarities = steps.withColumn("similarity", shared / (F.col("total") + foreign))
    return similarities.groupBy("doc", "passage").agg(
        F.max("similarity").alias("similarity")
    )
