"""Register directory-backed tables in the Spark catalog so that any session can query them."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketledger.sources.filesystem import Folder


class Dataset:
    """A database of external tables and views backed by a single directory.

    All definitions can be rebuilt from that directory, so Spark's in-memory catalog is sufficient.
    With a metastore, they are also visible to other applications. All DDL methods are idempotent.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(f"not a name for a dataset: {name!r}")
        self.spark, self.name = spark, name

    def qualified(self, relation: str) -> str:
        """Return the quoted, fully qualified name of a table or view."""
        return f"{quoted(self.name)}.{quoted(relation)}"

    def belongs_to(self, folder: Folder) -> bool:
        """Return whether the database exists and was created for ``folder``."""
        catalog = self.spark.catalog
        exists = catalog.databaseExists(self.name)
        return exists and catalog.getDatabase(self.name).description == folder.path

    def create(self, folder: Folder) -> None:
        """Create the database for ``folder`` if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} COMMENT {literal(folder.path)} "
            f"LOCATION {literal(folder.child('_catalog').path)}"
        )
        if not self.belongs_to(folder):
            raise ValueError(f"the name {self.name} is taken by another dataset")

    def has(self, relation: str) -> bool:
        """Return whether the table or view exists."""
        return self.spark.catalog.tableExists(self.qualified(relation))

    def read(self, relation: str) -> DataFrame:
        """Read a table or view, refreshing it first to avoid stale cached data."""
        self.spark.catalog.refreshTable(self.qualified(relation))
        return self.spark.table(self.qualified(relation))

    def define_table(
        self,
        relation: str,
        schema: StructType,
        folder: Folder,
        partition_by: Sequence[str] = (),
        clustering: str = "",
    ) -> None:
        """Create an external table if it does not exist, and add any missing columns."""
        table_name = self.qualified(relation)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"{partition_clause} {clustering} LOCATION {literal(folder.path)}"
        )
        existing = {column.lower() for column in self.read(relation).columns}
        if missing := [
            column for column in schema if column.name.lower() not in existing
        ]:
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD COLUMNS ({StructType(missing).toDDL()})"
            )

    def define_view(self, relation: str, query: str) -> None:
        """Create a view, or alter it in place so that it stays available to readers."""
        command = "ALTER" if self.has(relation) else "CREATE"
        self.spark.sql(f"{command} VIEW {self.qualified(relation)} AS {query}")

    def discover_partitions(self, relation: str) -> None:
        """Register the partitions found in the table's directory."""
        self.spark.sql(f"ALTER TABLE {self.qualified(relation)} RECOVER PARTITIONS")

    def set_partitions(self, relation: str, partition_paths: Iterable[str]) -> None:
        """Sync a table's partitions to the given paths (``a=1/b=2``). Only metadata changes."""
        table_name = self.qualified(relation)
        target = set(partition_paths)
        existing = {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {table_name}").collect()
        }
        if to_add := " ".join(map(_build_partition_clause, sorted(target - existing))):
            self.spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {to_add}")
        if to_drop := ", ".join(
            map(_build_partition_clause, sorted(existing - target))
        ):
            self.spark.sql(f"ALTER TABLE {table_name} DROP IF EXISTS {to_drop}")


def quoted(name: str) -> str:
    """Quote and escape ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_partition_clause(subfolder: str) -> str:
    key_values = (part.partition("=") for part in subfolder.split("/"))
    return f"PARTITION ({', '.join(f'{key} = {literal(value)}' for key, _, value in key_values)})"
