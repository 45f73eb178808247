"""Score toxicity with a weighted lexicon, and learn a lexicon from labelled documents.

Texts are normalized so that homoglyphs and leetspeak cannot hide a term, and an Aho-Corasick
automaton matches all terms and exception phrases at once. Scoring is one scan without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketledger.llm.documents import sample_labelled_documents
from marketledger.llm.near_dedup import find_near_duplicates
from marketledger.llm.toxic_terms import STARTER_LEXICON, Lexicon, fold_texts
from marketledger.llm.workers import map_texts
from marketledger.session import materialize

# Thresholds for learning a term: precision (the fraction of its mentions in toxic documents) and
# evidence (the log-likelihood ratio against the base rate).
_MIN_PRECISION = 0.6
_MIN_EVIDENCE = 9.0

# Terms below this precision are weak: they get half their weight at this evidence, less below it.
_HIGH_CONFIDENCE_PRECISION = 0.85
_WEAK_TERM_EVIDENCE = 11.0

_STEM_LENGTHS = range(4, 11)

# The odds that a text is toxic scale with its rate raised to this exponent.
_STEEPNESS = 4


def score_toxicity(docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_matches`` and distinct matched ``terms`` per row.

    The score is a logistic function of the logarithm of the text's :meth:`Lexicon.rate`. Texts that
    are null, empty or have no matches score 0. Texts are never truncated. Duplicate rows get the
    same score, other columns are ignored, and empty input produces no rows.
    """
    odds = F.pow(F.col("found.rate") / lexicon.midpoint, _STEEPNESS)
    return docs.select("doc_id", _matches(lexicon).alias("found")).select(
        "doc_id", (odds / (1 + odds)).alias("score"), "found.n_matches", "found.terms"
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    start: Lexicon = STARTER_LEXICON,
    max_examples: int = 50_000,
) -> Lexicon:
    """Extend a lexicon with the words and stems that predict toxicity in labelled documents.

    ``labels`` has ``doc_id`` and ``label``, which is 1 for toxic. At most ``max_examples``
    documents are sampled, and every predictive term is kept. Terms are weighted by precision.
    Weak terms are further down-weighted when they have little evidence, which lets several of them
    jointly flag a text when labels are scarce. Exact and near-duplicates count once, so that benign
    words in a heavily duplicated toxic text are not learned. The midpoint is fitted last. If either
    class has no examples, ``start`` is returned unchanged.
    """
    sample = sample_labelled_documents(docs, labels, max_examples)
    normalized = map_texts(fold_texts, F.col("text"), "string")
    examples = materialize(sample.select("doc_id", "label", normalized.alias("text")))
    term_counts = materialize(
        _deduplicate_examples(examples)
        .select(
            "label", F.explode(F.array_distinct(F.split("text", " "))).alias("term")
        )
        .filter("term != ''")
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("mentions"))
    )
    n_toxic, n_mentions = term_counts.agg(F.sum("toxic"), F.sum("mentions")).first()
    if not n_toxic or n_toxic == n_mentions:
        return start

    predictive_terms = _select_predictive_terms(
        term_counts, n_toxic / n_mentions
    ).orderBy(F.desc("evidence"), "term")
    learned_weights = {row.term: row.weight for row in predictive_terms.collect()}
    # Treat each initial weight as a prior worth one mention, so the examples can override it.
    updated_weights = {
        row.term: (row.toxic + start.weights[row.term]) / (row.mentions + 1)
        for row in term_counts.filter(F.col("term").isin(*start.weights)).collect()
    }
    lexicon = replace(
        start, weights={**start.weights, **learned_weights, **updated_weights}
    )
    return replace(lexicon, midpoint=_fit_midpoint(examples, lexicon))


def _matches(lexicon: Lexicon) -> Column:
    def match_text(lexicon: Lexicon, normalized: str) -> tuple:
        terms = lexicon.find(normalized)
        return lexicon.rate(terms, normalized), len(terms), sorted(set(terms))

    fields = {
        "rate": pa.float64(),
        "n_matches": pa.int64(),
        "terms": pa.list_(pa.string()),
    }
    match_batch = _make_batch_function(match_text, lexicon, pa.struct(fields))
    return map_texts(
        match_batch, F.col("text"), "rate double, n_matches long, terms array<string>"
    )


def _fit_midpoint(examples: DataFrame, lexicon: Lexicon) -> float:
    """Return the MAP estimate of the midpoint, with a log-normal prior around its current value."""
    bins = F.round(F.log(_matches(lexicon).rate), 1).alias("log_rate")
    histogram = (
        examples.select("label", bins).groupBy("label", "log_rate").count().collect()
    )
    log_grid = math.log(lexicon.midpoint) + np.linspace(-5, 5, 201)
    loss = (log_grid - math.log(lexicon.midpoint)) ** 2 / 2
    for label, log_rate, count in histogram:
        if log_rate is not None:
            loss += count * np.logaddexp(
                0, (2 * label - 1) * _STEEPNESS * (log_grid - log_rate)
            )
    return math.exp(log_grid[loss.argmin()])


def _select_predictive_terms(term_counts: DataFrame, base_rate: float) -> DataFrame:
    """Select individually predictive words, and stems of weaker words predictive in aggregate."""
    n_toxic = F.col("toxic")
    n_clean = F.col("mentions") - F.col("toxic")
    precision = n_toxic / F.col("mentions")
    evidence = n_toxic * F.log(precision / base_rate) + F.coalesce(
        n_clean * F.log((1 - precision) / (1 - base_rate)), F.lit(0.0)
    )
    is_predictive = (
        (precision >= _MIN_PRECISION)
        & (precision > base_rate)
        & (evidence >= _MIN_EVIDENCE)
    )
    is_strong = is_predictive & (precision >= _HIGH_CONFIDENCE_PRECISION)
    confidence = F.when(is_strong, 1.0).otherwise(
        1 / (1 + F.exp(_WEAK_TERM_EVIDENCE - evidence))
    )
    weight = confidence * n_toxic / (F.col("mentions") + 1)

    stem_counts = (
        term_counts.filter(~is_strong)
        .withColumn("length", F.explode(F.lit(list(_STEM_LENGTHS))))
        .filter(F.col("length") < F.length("term"))
        .groupBy(F.concat(F.left("term", "length"), F.lit("*")).alias("term"))
        .agg(F.sum("toxic").alias("toxic"), F.sum("mentions").alias("mentions"))
    )
    predictive_terms = term_counts.unionByName(stem_counts).filter(is_predictive)
    return predictive_terms.select(
        "term", evidence.alias("evidence"), weight.alias("weight")
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per label from each cluster of exact or near-duplicates."""
    clusters = find_near_duplicates(examples).join(
        examples.select("doc_id", "label"), "doc_id"
    )
    min_ids = clusters.groupBy("component_id", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    return examples.join(
        F.broadcast(materialize(min_ids.select("doc_id"))), "doc_id", "left_semi"
    )


def _make_batch_function(
    function: Callable[[Lexicon, str], object],
    lexicon: Lexicon,
    result_type: pa.DataType,
) -> Callable[[pa.Array], pa.Array]:
    """Wrap ``function`` for batches. Each worker builds the broadcast lexicon's automaton once."""
    lexicon_bc = SparkSession.active().sparkContext.broadcast(lexicon)

    def process_batch(texts: pa.Array) -> pa.Array:
        normalized = fold_texts(texts).to_pylist()
        return pa.array(
            [function(lexicon_bc.value, text) for text in normalized], result_type
        )

    return process_batch
