"""Five-stage pipeline that turns raw documents into token files for training.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the
``labels`` and ``benchmark`` tables. Each stage processes the full output of the previous one, and
all but the last preserve the input columns, regardless of name or type. Texts are never truncated,
null text is treated as empty, and empty input produces empty output.

Run it with ``spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from marketledger.llm.decontamination import drop_contaminated
from marketledger.llm.mixing import resample_documents, plain_text_ratio
from marketledger.llm.near_dedup import drop_near_duplicates
from marketledger.llm.quality import drop_low_quality, fit_quality_model
from marketledger.llm.queries import (
    TRAINING_MIX,
    read_labels,
    read_table,
    write_and_describe_tokens,
)
from marketledger.session import build_session, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a quality score below 0.5. Duplicate rows are kept or dropped together.

    Null and blank texts are always dropped. Without usable labels, all other rows are kept.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, read_labels(spark, sf_dir, "quality"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of documents whose five-word shingles overlap by 80% or more.

    The row with the smallest id is kept (nulls last), and duplicate rows are reduced to one.
    Texts without words never match another document.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains a benchmark item, including duplicates and regardless of id.

    Empty texts and null or empty benchmark items never match.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample each row zero or more times to match the training mix. Copies keep their id.

    A null source is treated as a separate source, and duplicate rows are sampled together.
    """
    return resample_documents(docs, TRAINING_MIX, plain_text_ratio())


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each row's token ids and return its position, length and checksum in the files.

    Null ids sort first, duplicate rows are adjacent, and empty text yields only the end token id.
    """
    return write_and_describe_tokens(docs, folder)


STAGES = [
    ("quality", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_to_target_weights),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *transform_stages, (_, write_stage) = STAGES
    for _, stage in transform_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, token_folder)


def main() -> None:
    """Write token files and an ``index`` table of their documents to the output folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("input", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder")
    args = parser.parse_args()
    run(build_session(), args.input, args.output).write.parquet(f"{args.output}/index")


if __name__ == "__main__":
    main()
