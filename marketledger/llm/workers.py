"""Helpers for running this package's Python code in Spark tasks with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from marketledger.session import apply_defaults, new_scratch_path
from marketledger.sources.filesystem import Folder

_ARROW_BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20

# Intermediate data is many times larger than the input text, so process batches in smaller slices.
_SLICE_BYTES = 2 << 20
_SLICE_ROWS = 1024


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and set memory limits unless already configured."""
    apply_defaults(spark)
    if spark.conf.get(_ARROW_BATCH_OPTION, None) is None:
        spark.conf.set(_ARROW_BATCH_OPTION, str(_ARROW_BATCH_BYTES))
    # Arrow's own allocator would retain freed memory, preventing NumPy from reusing it.
    spark.sparkContext.environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    _ship_library(spark.sparkContext)


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column, return_type: str
) -> Column:
    """Apply ``func`` to slices of a text column. Its input is valid UTF-8 with no nulls."""
    prepare_workers(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_batch_slices(texts)]
        )

    return F.arrow_udf(apply, return_type)(readable(text))


def readable(text: Column) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 so Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices bounded by row count and byte size.

    The last row of a slice may take it over the byte limit.
    """
    row_costs = np.maximum(
        pc.binary_length(texts).to_numpy(), _SLICE_BYTES // _SLICE_ROWS
    )
    slice_ids = (np.cumsum(row_costs, dtype=np.int64) - row_costs) // _SLICE_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


@lru_cache(maxsize=1)
def _ship_library(context: SparkContext) -> None:
    package = Path(__file__).resolve().parents[1]
    if not package.is_dir():
        # Imported from an archive, so it must already have been shipped by --py-files or addPyFile.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    folder = Folder(spark, new_scratch_path(spark, "library"))
    folder.write_bytes(f"{package.name}.zip", buffer.getvalue())
    context.addPyFile(f"{folder.uri}/{package.name}.zip")
