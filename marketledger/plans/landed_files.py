"""Load raw files from the landing area into the API responses table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.functions.numbers import total
from marketledger.plans.warehouse import Warehouse
from marketledger.session import checkpoint, run_concurrently
from marketledger.sources.inputs import ALL_PARTITIONS, Selection
from marketledger.sources.landing import read_json_lines, select_valid_responses
from marketledger.sources.responses import drop_copies
from marketledger.sources.schemas import RESPONSE_KEY
from marketledger.sources.tables import DAY_SCOPE_PARTITION_COLUMNS


def load_landing_area(
    landing_folder: str, warehouse: Warehouse, selection: Selection = ALL_PARTITIONS
) -> DataFrame:
    """Append deduplicated responses to ``api_responses`` and return load counts per partition.

    Corrupt lines go to ``quarantined_lines`` with their raw text and file name. The load is
    idempotent: reloading the same files adds no rows to either table.
    """
    lines = selection.apply(read_json_lines(warehouse.spark, landing_folder))
    lines = checkpoint(
        lines.withColumn("line", F.when(F.isnotnull("defect"), F.col("line")))
    )
    responses = select_valid_responses(lines)
    corrupt_lines = lines.filter("defect IS NOT NULL").select(
        *DAY_SCOPE_PARTITION_COLUMNS, "file_name", "defect", "line"
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.table("quarantined_lines").append_missing, corrupt_lines),
            partial(
                warehouse.table("api_responses").append_missing,
                drop_copies(responses),
                key=["snapshot_date", *RESPONSE_KEY],
            ),
        ],
    )

    line_counts = lines.groupBy(*DAY_SCOPE_PARTITION_COLUMNS).agg(
        F.count("*").alias("lines_read"), F.count("defect").alias("corrupt_lines")
    )
    response_counts = (
        drop_copies(responses.withColumn("chars", F.char_length("body")))
        .groupBy(*DAY_SCOPE_PARTITION_COLUMNS)
        .agg(F.count("*").alias("responses_loaded"), total("chars").alias("body_chars"))
    )
    return line_counts.join(
        response_counts, list(DAY_SCOPE_PARTITION_COLUMNS), "left"
    ).fillna(0)
