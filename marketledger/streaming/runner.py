"""Streaming readers for input tables and a ``foreachBatch`` query runner."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from marketledger.plans.warehouse import Warehouse
from marketledger.session import new_scratch_path, temporary_steps
from marketledger.sources.filesystem import Folder
from marketledger.sources.inputs import Inputs
from marketledger.sources.landing import get_batch_limit_options
from marketledger.sources.schemas import INPUT_SCHEMAS
from marketledger.sources.versioned_tables import BatchLog


def follow(
    inputs: Inputs,
    table: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read the existing and newly arriving files in an input table's directory as a stream."""
    if Folder(inputs.spark, inputs.path(table)).is_file():
        raise ValueError(
            f"{inputs.path(table)} is a single file, but a stream follows a folder"
        )
    limit_options = get_batch_limit_options(
        inputs.spark, files_per_batch, bytes_per_batch
    )
    reader = inputs.spark.readStream.schema(INPUT_SCHEMAS[table])
    return reader.options(**limit_options).parquet(inputs.path(table))


def replay(inputs: Inputs, table: str, num_batches: int = 3) -> DataFrame:
    """Replay a stored table in about ``num_batches`` micro-batches to rebuild a stream's results.

    Batches consist of whole files, so a table with too few files is first rewritten as smaller
    files in a scratch directory.
    """
    source_df = inputs.read(table)
    if len(source_df.inputFiles()) < num_batches:
        rows_per_file = math.ceil(source_df.count() / num_batches)
        inputs = Inputs(inputs.spark, new_scratch_path(inputs.spark, "replay"))
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            inputs.path(table)
        )
    num_files = len(inputs.read(table).inputFiles())
    return follow(inputs, table, max(1, math.ceil(num_files / num_batches)))


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
    tables: Sequence[BatchLog] = (),
) -> None:
    """Call ``write_batch`` with each micro-batch and its id, resuming from the last checkpoint.

    Returns once all available input has been processed, or keeps running if ``trigger_interval``
    is set (e.g. ``"5 minutes"``). An interrupted batch is retried with the same id and rows, so
    ``write_batch`` must be idempotent. After each batch, its intermediate results are deleted,
    along with any directories of ``tables`` that are no longer needed, even for a restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps():
            write_batch(batch_df, batch_id)
        for table in tables:
            table.free()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.path(f"stream_progress/{name}"))
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )
