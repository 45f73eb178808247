"""Append-only Parquet tables."""

from __future__ import annotations

import io
import json
import secrets
from collections.abc import Callable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from marketledger.session import checkpoint
from marketledger.sources.catalog import Dataset
from marketledger.sources.filesystem import Folder
from marketledger.sources.inputs import collect_snapshot_dates

DAY_PARTITION_COLUMNS = ("snapshot_date",)
DAY_SCOPE_PARTITION_COLUMNS = ("snapshot_date", "scope")

# Parquet's summary file for the table schema. Spark's metadata key holds the non-partition
# columns, while this library's key holds all columns in order.
_SCHEMA_FILE = "_common_metadata"
_SPARK_METADATA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
_SCHEMA_METADATA_KEY = b"marketledger.schema"


def mark_required(schema: StructType, *names: str) -> StructType:
    """Mark columns as required in column metadata, since the Parquet schema cannot declare it."""
    return StructType(
        [
            (
                StructField(column.name, column.dataType, metadata={"required": True})
                if column.name in names
                else column
            )
            for column in schema
        ]
    )


def required_columns(schema: StructType) -> list[str]:
    """Return the names of columns that must be non-null in rows written by the sales job."""
    return [column.name for column in schema if column.metadata.get("required")]


class Table:
    """An append-only Parquet table. Supports only one writer at a time.

    The schema is declared in Parquet's ``_common_metadata`` file, which ``spark.read.parquet``
    prefers to any data file. This gives empty tables a schema and allows adding columns without
    rewriting data. For externally written folders, the schema is inferred from the data files.
    ``partition_by`` applies only to new tables; a table with files keeps its partitioning.
    ``dataset`` returns the catalog dataset to keep in sync on every change, or None.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        dataset: Callable[[], Dataset | None] = lambda: None,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self._new_layout = list(partition_by)
        self._dataset = dataset
        self._folder = Folder(spark, self.path)
        self.name = self._folder.name

    @property
    def partition_by(self) -> list[str]:
        """The table's partition columns."""
        return (
            self._folder.partition_columns() if self.has_files() else self._new_layout
        )

    def has_files(self) -> bool:
        """Return whether the table contains any data files or partition folders."""
        return self._folder.holds("[^_.]*")

    def schema(self) -> StructType | None:
        """Return the stored schema, or None if the table does not exist."""
        if self._folder.holds(_SCHEMA_FILE):
            arrow_schema = pq.read_schema(
                io.BytesIO(self._folder.read_bytes(_SCHEMA_FILE))
            )
            if _SCHEMA_METADATA_KEY in (arrow_schema.metadata or {}):
                return StructType.fromJson(
                    json.loads(arrow_schema.metadata[_SCHEMA_METADATA_KEY])
                )
        if self.has_files():
            return self.spark.read.option("mergeSchema", True).parquet(self.path).schema
        return None

    def existing_schema(self) -> StructType:
        """Return the stored schema, raising FileNotFoundError if the table does not exist."""
        schema = self.schema()
        if schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return schema

    def ensure(self, schema: StructType) -> StructType:
        """Create an empty table if it does not exist, and return its current schema."""
        return self.schema() or self._declare(schema)

    def add_missing_columns(self, schema: StructType) -> list[str]:
        """Add any missing columns and return their names. They read as null in existing rows."""
        current_schema = self.existing_schema()
        existing_names = {name.lower() for name in current_schema.names}
        missing_columns = [
            column for column in schema if column.name.lower() not in existing_names
        ]
        if missing_columns:
            self._declare(StructType([*current_schema, *missing_columns]))
        return [column.name for column in missing_columns]

    def register(self, dataset: Dataset, name: str | None = None) -> None:
        """Create or update the catalog table for this folder, named after the folder by default."""
        name = name or self.name
        partition_columns = self.partition_by
        dataset.define_table(
            name, self.existing_schema(), self._folder, partition_columns
        )
        if partition_columns and self.has_files():
            dataset.discover_partitions(name)

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        schema = self.existing_schema()
        df = self.spark.read.schema(schema).parquet(self.path).select(*schema.names)
        # Partition paths cannot encode empty strings, so Spark reads them back as null.
        string_columns = [
            name for name in self.partition_by if schema[name].dataType == StringType()
        ]
        return df.fillna("", string_columns) if string_columns else df

    def aligned(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema, creating the table if needed. Extra columns raise."""
        schema = self.ensure(df.schema)
        unknown_columns = sorted(set(df.columns) - set(schema.names))
        if unknown_columns:
            raise ValueError(f"{self.path} has no column {', '.join(unknown_columns)}")
        return df.to(schema)

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if needed. Unknown columns raise ValueError."""
        self._write(self.aligned(df))

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` unless a previous write has completed."""
        if not self._folder.holds("_SUCCESS"):
            self.append_missing(df)

    def append_missing(
        self, df: DataFrame, key: Sequence[str] | None = None
    ) -> DataFrame:
        """Idempotently append the rows that are not yet in the table, and return them.

        Rows are compared individually, so a retry also completes a partial write. They are
        matched on ``key``, whose columns must not be null. If no key is given or the table lacks
        a key column, whole rows are matched one-to-one (``EXCEPT ALL``).
        """
        df = self.aligned(df)
        if self.has_files():
            df = checkpoint(df)
            has_key = key is not None and set(key) <= set(df.columns)
            existing_df = self._possible_matches(df, key if has_key else df.columns)
            if has_key:
                df = df.join(existing_df, list(key), "left_anti").select(*df.columns)
            elif not existing_df.isEmpty():
                df = df.exceptAll(existing_df)
        self._write(df)
        return df

    def _possible_matches(
        self, df: DataFrame, match_columns: Sequence[str]
    ) -> DataFrame:
        """Read existing rows for only the days and runs in ``df``, a small subset of the table."""
        existing_df = self.read()
        if "snapshot_date" in match_columns and "snapshot_date" in self.partition_by:
            day = F.col("snapshot_date")
            existing_df = existing_df.where(
                day.isin(collect_snapshot_dates(df)) | day.isNull()
            )
        if "run_id" in match_columns:
            run_ids_df = df.select(F.col("run_id").alias("new_run_id")).distinct()
            existing_df = existing_df.join(
                run_ids_df, F.expr("run_id <=> new_run_id"), "left_semi"
            )
        return existing_df

    def _write(self, df: DataFrame) -> None:
        partition_columns = self.partition_by
        was_empty = not self.has_files()
        if partition_columns:
            # Rebalance to avoid small files while still splitting skewed days across tasks.
            df = df.hint("rebalance", *partition_columns)
        (
            df.write.mode("append")
            # A killed job leaves completed task output in a staging folder named after the
            # attempt id. With the default id, the next append would commit that stale output.
            .option("mapreduce.job.application.attempt.id", 1 + secrets.randbits(30))
            .partitionBy(*partition_columns)
            .parquet(self.path)
        )
        if partition_columns and was_empty:
            self._declare(self.existing_schema())
        else:
            self._announce()

    def _declare(self, schema: StructType) -> StructType:
        schema = schema.toNullable()
        partition_columns = self._folder.partition_columns()
        data_schema = StructType(
            [column for column in schema if column.name not in partition_columns]
        )
        metadata = {
            _SPARK_METADATA_KEY: data_schema.json(),
            _SCHEMA_METADATA_KEY: schema.json(),
        }
        buffer = io.BytesIO()
        pq.write_metadata(to_arrow_schema(data_schema).with_metadata(metadata), buffer)
        self._folder.write_bytes(_SCHEMA_FILE, buffer.getvalue())
        self._announce()
        return schema

    def _announce(self) -> None:
        if dataset := self._dataset():
            self.register(dataset)
