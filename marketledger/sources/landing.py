"""Read and write the landing area: API responses as JSON lines, partitioned by date and scope."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketledger.functions.json_values import with_parsed_object
from marketledger.functions.text import or_empty
from marketledger.sources.filesystem import Folder
from marketledger.sources.schemas import INPUT_SCHEMAS, RESPONSE_KEY
from marketledger.sources.tables import DAY_SCOPE_PARTITION_COLUMNS

_BYTES_PER_CORE = 128 << 20

_FILE_SCHEMA = "value string, snapshot_date date, scope string"
_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def to_json_lines(responses: DataFrame) -> DataFrame:
    """Keep the partition columns and serialize the rest of each response to a JSON ``value``."""
    json_line = F.to_json(F.struct(*_build_line_schema().names), _TIME_OPTIONS)
    return responses.select(*DAY_SCOPE_PARTITION_COLUMNS, json_line.alias("value"))


def write_json_lines(lines: DataFrame, path: str) -> None:
    """Append the output of :func:`to_json_lines` to a landing area."""
    writer = lines.hint("rebalance", *DAY_SCOPE_PARTITION_COLUMNS).write.mode("append")
    writer.partitionBy(*DAY_SCOPE_PARTITION_COLUMNS).text(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per landed line, with its ``file_name``, raw text and parsed response.

    ``defect`` is null for valid lines. Files are read as text because Spark's JSON reader
    silently skips blank lines and anything after a line's first value.
    """
    if not _has_landing_data(spark, path):
        empty_df = spark.createDataFrame(
            [], f"{_FILE_SCHEMA}, _metadata struct<file_path: string>"
        )
        return _parse_lines(empty_df.limit(0))
    return _parse_lines(spark.read.schema(_FILE_SCHEMA).text(path, lineSep="\n"))


def stream_json_lines(
    spark: SparkSession, path: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Like :func:`read_json_lines`, but streaming. Spark needs a file to infer the partitioning."""
    if not _has_landing_data(spark, path):
        raise FileNotFoundError(f"no file has landed in {path} yet")
    limit_options = get_batch_limit_options(spark, size=bytes_per_batch)
    reader = spark.readStream.schema(_FILE_SCHEMA).options(**limit_options)
    return _parse_lines(reader.text(path, lineSep="\n"))


def get_batch_limit_options(
    spark: SparkSession, max_files: int | None = None, size: int | None = None
) -> dict[str, int]:
    """Return the option that limits a micro-batch by file count, or otherwise by size in bytes.

    The default gives about one task per core. A batch always contains at least one file.
    """
    if max_files:
        return {"maxFilesPerTrigger": max_files}
    return {
        "maxBytesPerTrigger": size
        or _BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    }


def select_valid_responses(lines: DataFrame) -> DataFrame:
    """Return the responses from valid lines, including duplicates."""
    columns = StructType.fromDDL(INPUT_SCHEMAS["api_responses"]).names
    return lines.filter("defect IS NULL").select(*columns)


def _has_landing_data(spark: SparkSession, path: str) -> bool:
    return Folder(spark, path).holds("snapshot_date=*")


def _parse_lines(raw_df: DataFrame) -> DataFrame:
    lines = raw_df.select(
        "snapshot_date",
        or_empty("scope").alias("scope"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
    )
    has_null_key = F.expr(
        " OR ".join(f"response.{name} IS NULL" for name in RESPONSE_KEY)
    )
    defect = F.when(F.isnull("response"), "not_json_object").when(
        has_null_key, "missing_key"
    )
    parsed_df = with_parsed_object(
        lines, "response", "line", _build_line_schema().simpleString()
    )
    return parsed_df.select("*", "response.*", defect.alias("defect")).drop("response")


def _build_line_schema() -> StructType:
    schema = StructType.fromDDL(INPUT_SCHEMAS["api_responses"])
    return StructType(
        [field for field in schema if field.name not in DAY_SCOPE_PARTITION_COLUMNS]
    )
