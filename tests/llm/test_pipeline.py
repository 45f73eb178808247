"""End-to-end tests of the five pipeline stages on a synthetic corpus that exercises each one."""

from collections import Counter

import corpus_pipeline
from marketledger.session import materialize
from tests.llm.corpus import documents, replace_words, prose, words
from tests.results import make_df, rows

SCHEMA = "doc_id long, text string, source string"


def write_tables(spark, output_dir, docs, labels, benchmark_items):
    tables = {
        "documents": documents(spark, docs, SCHEMA),
        "labels": make_df(spark, labels, "doc_id long, quality int"),
        "benchmark": make_df(spark, benchmark_items, "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{output_dir}/{name}.parquet")
    return tables["documents"]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_text = prose(500, 30)
    clean = [(n, prose(n, 100), ["a", "b", None][n % 3]) for n in range(30)]
    low_quality = [
        (n, "!! ".join(words(n, 50)).upper(), "a") for n in range(30, 36)
    ] + [(36, None, None)]
    duplicates = [
        clean[0],
        (None, clean[2][1], "a"),
        (40, replace_words(clean[1][1], 1, 1), "b"),
    ]
    contaminated = [(50, f"{prose(50, 20_000)} {benchmark_text}", "a")]
    labels = [(n, int(n < 30)) for n in range(0, 36, 2)]
    docs_df = write_tables(
        spark,
        tmp_path,
        clean + low_quality + duplicates + contaminated,
        labels,
        [(1, benchmark_text)],
    )
    columns, id_counts_by_stage = docs_df.columns, []

    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in rows(docs_df, "doc_id"))
        )

    expected_by_stage = [clean + duplicates + contaminated, clean + contaminated, clean]
    assert id_counts_by_stage[:3] == [
        Counter(doc_id for doc_id, *_ in stage_rows) for stage_rows in expected_by_stage
    ]
    assert [
        sum(id_counts_by_stage[3][n] for n in range(source, 30, 3))
        for source in range(3)
    ] == [20, 17, 8]
    assert id_counts_by_stage[4] == id_counts_by_stage[3]


def test_empty_tables_pass_through(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])

    result_df = corpus_pipeline.run(spark, str(tmp_path))

    assert (result_df.columns, rows(result_df)) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        [],
    )
