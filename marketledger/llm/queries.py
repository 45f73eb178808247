"""Corpus queries over a directory of tables, each exposed as a function of ``(spark, data_dir)``.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` and
``conversations``, each stored as ``<name>.parquet``. Each ``<NAME>_SQL`` constant is the DuckDB
reference SQL for a query's result, or for its deterministic part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketledger.llm.conversation_trie import build_prefix_trie
from marketledger.llm.decontamination import compute_benchmark_overlap
from marketledger.llm.documents import text_or_empty
from marketledger.llm.exact_dedup import find_exact_duplicates
from marketledger.llm.html_extraction import extract_main_text
from marketledger.llm.minhash import SimilarityConfig
from marketledger.llm.mixing import MixConfig, mix_sources, plain_text_ratio
from marketledger.llm.near_dedup import find_near_duplicates
from marketledger.llm.quality import fit_quality_model, score_quality
from marketledger.llm.substring_dedup import remove_repeated_substrings
from marketledger.llm.token_counts import count_document_tokens
from marketledger.llm.token_files import read_token_files, write_token_files
from marketledger.llm.toxicity import learn_lexicon, score_toxicity
from marketledger.llm.url_filter import UrlRule, classify_urls
from marketledger.llm.vocabulary import resolve_tokenizer_path
from marketledger.llm.whitening import (
    fit_whitening,
    identity_error,
    is_usable,
    whitened,
)
from marketledger.session import apply_defaults, materialize, new_scratch_path

TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)

CONTEXT_TOKENS = 1024
END_OF_DOCUMENT_ID = 1

# Embeddings are compared and whitened in fixed point, with this many quantization steps per unit.
EMBEDDING_STEPS = 256
WHITENED_COMPONENTS = 4

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# Host and path patterns to block when no explicit rule matches.
URL_FALLBACKS = (
    UrlRule("block", "ads-*"),
    UrlRule("block", "adult-*"),
    UrlRule("block", "*casino*"),
    UrlRule("block", "*porn*"),
    UrlRule("block", "spam-*"),
    UrlRule("block", "*", "/*.exe"),
    UrlRule("block", "*", "/wp-admin/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply the session defaults and read the named Parquet table from ``data_dir``."""
    apply_defaults(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read ``doc_id`` and ``label`` for one kind of label, ``quality`` or ``toxic``."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(kind).alias("label")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in the training mix, preferring plain prose."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), TRAINING_MIX, plain_text_ratio()
    )


SOURCE_SIZES_SQL = r"""
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT *, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
      FROM documents)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents, marking the largest id in each group as kept."""
    digest = F.sha2(text_or_empty(), 256).alias("text_sha256")
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), extras=[digest]
    )


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality using a model trained with a third of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, folds=3)
    model = fit_quality_model(
        docs, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _with_predictions(score_quality(docs, model), held_out, threshold=0.5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity using a lexicon learned with a quarter of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=4)
    lexicon = learn_lexicon(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _with_predictions(score_toxicity(docs, lexicon), held_out, threshold=0.3)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report each document's closest match."""
    docs = read_table(spark, data_dir, "documents")
    return compute_benchmark_overlap(docs, read_table(spark, data_dir, "benchmark"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose five-word shingles overlap by at least 85%."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(threshold=0.85)
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and byte-level BPE tokens, flagging documents that exceed the context length."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_document_tokens(docs, resolve_tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the rule that applied."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES, URL_FALLBACKS)


DECIDING_URL_RULES_SQL = """
WITH rules(rule_host, rule_path) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(rule_host || rule_path, len(rule_host || rule_path)) AS rule
FROM urls LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY page_id, host, path
"""


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back a summary of each document."""
    return write_and_describe_tokens(read_table(spark, data_dir, "documents"))


def write_and_describe_tokens(
    docs: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write token files and read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``output_dir`` defaults to a new directory under the session's shared scratch directory.
    """
    spark = docs.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path("word_bpe_49k.json"),
        END_OF_DOCUMENT_ID,
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's repeated substrings of 200+ bytes and hash the remaining bytes."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=200
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's whitened coordinates on the top four principal components.

    Values are floored to fixed point, and the quantized vectors are deduplicated before fitting.
    ``deviation`` is a vector's exact squared distance from the mean multiplied by ``n`` squared,
    or null on 64-bit overflow. Invalid vectors and zero-variance components produce no rows.
    """
    embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_usable(F.col("embedding"))
    )
    quantized = F.transform(
        "embedding", lambda c: F.floor(c.cast("double") * EMBEDDING_STEPS)
    )
    vectors = embeddings.select("vec_id", quantized.alias("embedding"))
    distinct_vectors = materialize(vectors.select("embedding").distinct())
    model = fit_whitening(distinct_vectors).top(WHITENED_COMPONENTS)

    def squared_deviation(value: Column, total: Column) -> Column:
        scaled_diff = F.try_subtract(F.try_multiply("n", value), total)
        return F.try_multiply(scaled_diff, scaled_diff)

    sums = F.lit([str(total) for total in model.sums]).try_cast("array<long>")
    squared_deviations = F.zip_with("embedding", sums, squared_deviation)
    explained_ratios = F.lit(model.explained.tolist()).cast("array<double>")
    return (
        vectors.withColumn("n", F.lit(model.count).cast("long"))
        .withColumn(
            "deviation",
            F.aggregate(squared_deviations, F.lit(0).cast("long"), F.try_add),
        )
        .select(
            "*",
            F.posexplode(whitened(F.col("embedding"), model)).alias(
                "place", "whitened"
            ),
        )
        .select(
            *[
                "vec_id",
                (F.col("place") + 1).alias("component"),
                "n",
                "deviation",
                "whitened",
            ],
            explained_ratios[F.col("place")].alias("explained"),
            F.lit(identity_error(distinct_vectors, model)).alias("identity_error"),
        )
    )


EMBEDDING_DEVIATIONS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor({EMBEDDING_STEPS} * c::DOUBLE)::BIGINT FOR c IN embedding] AS x
    FROM embeddings WHERE len([c FOR c IN embedding IF isfinite(c)]) = len(embedding)
), totals AS (
    SELECT dimension, count(*) AS n, sum(x[dimension]) AS total
    FROM (SELECT DISTINCT x, generate_subscripts(x, 1) AS dimension FROM vectors) GROUP BY ALL
)
SELECT vec_id, n, sum((n * entry - total) * (n * entry - total))::BIGINT AS deviation
FROM (SELECT vec_id, generate_subscripts(x, 1) AS dimension, unnest(x) AS entry FROM vectors)
JOIN totals USING (dimension) GROUP BY ALL
"""


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each distinct conversation prefix, its members and the savings from sharing it."""
    return describe_trie(read_table(spark, data_dir, "conversations"))


def describe_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return the prefix trie's nodes, each with a digest of the conversations that end there."""
    return (
        build_prefix_trie(turns, conv_ids)
        .with_ending_digests()
        .drop("node", "parent", "last_turn")
    )


def trie_nodes_sql(turns_sql: str) -> str:
    """Build the SQL for :func:`describe_trie` over ``turns_sql``, for ids in ``conversations``."""
    return f"""
WITH turns AS ({turns_sql}), said AS (
    SELECT conv_id, list([coalesce(role, ''), coalesce(text, '')]
                         ORDER BY turn NULLS FIRST) AS turns
    FROM turns GROUP BY conv_id
), prefixes AS (
    SELECT conv_id, coalesce(turns, []) AS whole, unnest(range(len(whole) + 1)) AS depth
    FROM (SELECT DISTINCT conv_id FROM conversations) LEFT JOIN said USING (conv_id)
), nodes AS (
    SELECT whole[:depth] AS prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
           sha256(coalesce(string_agg(conv_id, ',' ORDER BY conv_id)
                           FILTER (depth = len(whole)), '')) AS ends_sha256
    FROM prefixes GROUP BY ALL
), linked AS (
    SELECT nodes.*,
           (SELECT conv_id FROM nodes AS above
            WHERE nodes.depth > 0 AND above.prefix = nodes.prefix[:-2]) AS parent_conv_id,
           (SELECT count(*) FROM nodes AS below
            WHERE below.depth > 0 AND below.prefix[:-2] = nodes.prefix) AS n_children
    FROM nodes
), subtrees AS (
    SELECT prefix[:top] AS prefix, count(*) FILTER (n_children = 0) AS n_leaves,
           coalesce(sum((n_convs - 1) * length(prefix[-1][2])), 0)::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS top FROM linked) GROUP BY 1
)
SELECT conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256
FROM linked JOIN subtrees USING (prefix)
"""


CONVERSATION_PREFIXES_SQL = trie_nodes_sql("FROM conversations")


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _with_predictions(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
