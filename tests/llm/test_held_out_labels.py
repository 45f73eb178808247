"""Check that held-out labels do not leak into training for either classifier query."""

import pytest

from marketledger.llm import queries
from tests.results import assert_results_equal


@pytest.mark.parametrize(
    "query, kind",
    [(queries.document_quality, "quality"), (queries.document_toxicity, "toxic")],
)
def test_flipping_held_out_labels_does_not_change_scores(
    spark, data_dir, tmp_path, query, kind
):
    scores = query(spark, data_dir)
    labels = queries.read_table(spark, data_dir, "labels").join(scores, "doc_id")
    flipped_labels = labels.selectExpr(
        "doc_id", f"if(held_out, 1 - {kind}, {kind}) AS {kind}"
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    assert_results_equal(query(spark, tmp_path), scores)
