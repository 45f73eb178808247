"""Extract the main text of web pages using per-host wrapper induction.

Each host's pages are hash-partitioned into *panels* of a few dozen pages, enough to separate the
template from the content. Each panel induces its own wrapper, so every page contributes to
induction and is parsed and shuffled once, and large hosts are distributed across the cluster.
Panels are sized by page count, not bytes; a task keeps the parsed text trees but not the HTML.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.llm.documents import text_or_empty
from marketledger.llm.page_tree import parse_page
from marketledger.llm.workers import prepare_workers, readable
from marketledger.llm.wrappers import extract_page_texts
from marketledger.operators.skew import repeat_rows
from marketledger.session import materialize

_OUTPUT_BATCH_ROWS = 64


def extract_main_text(pages: DataFrame, panel_size: int = 32) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text``, one block per line, for each row.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are removed.
    A host with a single page has no known template, so extraction falls back to page structure.
    Pages are parsed in full regardless of length, depth or width.

    Null or empty HTML gives an empty text. Pages whose URL is null or has no host are treated as
    one host. Duplicate pages and rows do not cause content to be classified as template, and a row
    gets the same text however often it is duplicated. Other columns are ignored, and empty input
    gives an empty result.
    """
    prepare_workers(pages.sparkSession)
    keyed_pages = pages.select(
        "page_id",
        "url",
        readable(F.col("html")).alias("html"),
        F.lower(F.regexp_extract(text_or_empty("url"), "://([^/?#]*)", 1)).alias(
            "host"
        ),
        F.xxhash64("page_id", "url", "html").alias("page_hash"),
    )
    row_counts = materialize(
        keyed_pages.groupBy("host", "page_hash").agg(F.count("*").alias("rows"))
    )
    panel_counts = row_counts.groupBy("host").agg(
        F.ceil(F.count("*") / panel_size).alias("panels")
    )
    panel_id = F.pmod("page_hash", F.coalesce("panels", F.lit(1)))

    # Duplicate rows hash to the same panel, so collapse each hot key into one row with a count.
    hot_keys = materialize(
        row_counts.filter(F.col("rows") > panel_size).select("page_hash")
    )
    hot_pages = (
        keyed_pages.join(hot_keys, "page_hash", "left_semi")
        .groupBy(*keyed_pages.columns)
        .count()
    )
    regular_pages = keyed_pages.join(hot_keys, "page_hash", "left_anti").withColumn(
        "count", F.lit(1)
    )

    schema_df = hot_pages.select("page_id", "url", F.col("html").alias("text"), "count")
    extracted = (
        regular_pages.unionByName(hot_pages)
        .join(materialize(panel_counts.filter("panels > 1")), "host", "left")
        .select("host", panel_id.alias("panel"), "page_id", "url", "html", "count")
        .groupBy("host", "panel")
        .applyInArrow(_extract_text_batches, schema_df.schema.toNullable())
    )
    if hot_keys.isEmpty():
        return extracted.drop("count")
    return repeat_rows(materialize(extracted), F.col("count")).drop("count")


def _extract_text_batches(panel: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pages, trees = [], {}
    for batch in panel:
        batch = batch.drop_columns(["host", "panel"]).rename_columns({"html": "text"})
        for page_id, url, html, count in zip(*batch.to_pydict().values()):
            digest = sha256(html.encode()).digest()
            if digest not in trees:
                trees[digest] = parse_page(html)
            pages.append((page_id, url, digest, count))

    # Sort by digest so that the wrapper does not depend on input row order.
    digests = sorted(trees)
    texts = dict(
        zip(digests, extract_page_texts([trees[digest] for digest in digests]))
    )
    results = (
        (page_id, url, texts[digest], count) for page_id, url, digest, count in pages
    )
    while rows := list(islice(results, _OUTPUT_BATCH_ROWS)):
        yield pa.record_batch(list(zip(*rows)), schema=batch.schema)
