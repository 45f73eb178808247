"""The warehouse directory where jobs store their output tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketledger.session import apply_defaults, run_concurrently, new_scratch_path
from marketledger.sources.catalog import Dataset
from marketledger.sources.filesystem import Folder
from marketledger.sources.revisions import RevisionedTable, RevisionStore
from marketledger.sources.schemas import (
    INVENTORY_RUN_SCHEMA,
    INVENTORY_TABLES,
    SALES_RUN_SCHEMA,
    SALES_TABLES,
)
from marketledger.sources.tables import (
    DAY_PARTITION_COLUMNS,
    DAY_SCOPE_PARTITION_COLUMNS,
    Table,
)
from marketledger.sources.versioned_tables import BatchLog

# Metadata file containing the dataset name that the warehouse is published under.
_DATASET_FILE = "_dataset"

# Maps each revision store directory to its tables and run outcome schema.
_REVISIONED_TABLES = {
    "sales_revisions": (SALES_TABLES, SALES_RUN_SCHEMA),
    "inventory_revisions": (INVENTORY_TABLES, INVENTORY_RUN_SCHEMA),
}

# Partition columns applied when a table is created. Unlisted tables are unpartitioned.
TABLE_LAYOUTS = {
    "api_responses": DAY_SCOPE_PARTITION_COLUMNS,
    "orders_raw": DAY_SCOPE_PARTITION_COLUMNS,
    "order_items_raw": DAY_SCOPE_PARTITION_COLUMNS,
    "orders_daily_agg": DAY_SCOPE_PARTITION_COLUMNS,
    "sales_asin_daily": DAY_SCOPE_PARTITION_COLUMNS,
    "country_sales_backfill": DAY_SCOPE_PARTITION_COLUMNS,
    "order_asin_facts": DAY_PARTITION_COLUMNS,
    "orders_checkpoint": DAY_PARTITION_COLUMNS,
    "new_orders": DAY_PARTITION_COLUMNS,
    "inventory_fba": DAY_PARTITION_COLUMNS,
    "inventory_awd": DAY_PARTITION_COLUMNS,
    "sales_run_log": DAY_PARTITION_COLUMNS,
    "inventory_run_log": DAY_PARTITION_COLUMNS,
    "daily_agg_history": DAY_PARTITION_COLUMNS,
    "asin_daily_history": DAY_PARTITION_COLUMNS,
    "order_items_history": DAY_PARTITION_COLUMNS,
    "stock_history": DAY_PARTITION_COLUMNS,
}


class Warehouse:
    """A root directory with one subdirectory per output table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        apply_defaults(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._root = Folder(spark, self.folder)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared directory, for trial runs."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path of a table, model or streaming checkpoint."""
        return f"{self.folder}/{name}"

    @cached_property
    def revisions(self) -> dict[str, RevisionStore]:
        """Revision stores by table name, for tables whose runs a job or stream may rewrite."""
        stores_by_table = {}
        for folder, (tables, outcome_schema) in _REVISIONED_TABLES.items():
            store = RevisionStore(
                self.spark, self.path(folder), tables, outcome_schema, self.dataset
            )
            stores_by_table |= dict.fromkeys(tables, store)
        return stores_by_table

    def table(self, name: str) -> Table:
        """Return an appendable table, including any run revisions. It need not exist yet."""
        if name in self.revisions:
            return RevisionedTable(
                self.revisions[name], self.path(name), TABLE_LAYOUTS[name], self.dataset
            )
        if name in TABLE_LAYOUTS:
            return Table(self.spark, self.path(name), TABLE_LAYOUTS[name], self.dataset)
        return Table(self.spark, self.path(name))

    @property
    def dataset_name(self) -> str:
        """A dataset name unique to this warehouse, derived from its root URI."""
        return f"warehouse_{uuid.uuid5(uuid.NAMESPACE_URL, self._root.uri).hex}"

    def attach(self, name: str) -> Dataset:
        """Create this warehouse's catalog dataset and persist its name for later jobs."""
        dataset = Dataset(self.spark, name)
        if (existing := self.dataset()) and existing.name != name:
            raise ValueError(f"{self.folder} is published as {existing.name} already")
        dataset.create(self._root)
        self._root.write_bytes(_DATASET_FILE, name.encode())
        return dataset

    def dataset(self) -> Dataset | None:
        """Return the warehouse's dataset in this application's catalog, or None if unpublished."""
        if not self._root.holds(_DATASET_FILE):
            return None
        dataset = Dataset(self.spark, self._root.read_bytes(_DATASET_FILE).decode())
        return dataset if dataset.belongs_to(self._root) else None

    def copy_in(self, name: str, df: DataFrame) -> Table:
        """Seed a table with a copy of ``df``, using the table's configured partitioning."""
        table = self.table(name)
        table.seed(df)
        return table

    @contextmanager
    def new_edition(self, name: str) -> Iterator[Warehouse]:
        """Yield a warehouse whose tables atomically supersede the last edition on a clean exit."""
        edition_no = 1 + max(
            (int(path.rsplit("-", 2)[1]) for path in self._editions(name)), default=0
        )
        edition_dir = self._root.child(
            f"{name}/edition-{edition_no:08d}-{uuid.uuid4().hex}"
        )
        yield Warehouse(self.spark, edition_dir.path)
        edition_dir.write_bytes("_SUCCESS", b"")

    def edition(self, name: str) -> Warehouse:
        """Return the latest committed edition."""
        if not (editions := self._editions(name)):
            raise FileNotFoundError(f"nothing has been published in {self.path(name)}")
        return Warehouse(self.spark, editions[-1])

    def publish(self, name: str, tables: Mapping[str, DataFrame]) -> None:
        """Write the tables as a new edition, partitioned by day and scope."""
        with self.new_edition(name) as edition:
            targets = [
                Table(self.spark, edition.path(table), DAY_SCOPE_PARTITION_COLUMNS)
                for table in tables
            ]
            append_tasks = [
                partial(table.append, df) for table, df in zip(targets, tables.values())
            ]
            run_concurrently(self.spark, append_tasks)

    def published(self, name: str, table: str) -> Table:
        """Return a table from the latest committed edition."""
        return self.edition(name).table(table)

    def superseded_folders(self, earlier_commits: int = 0) -> list[str]:
        """List revision and version directories not needed for recovery, for retention cleanup."""
        version_dirs = [
            *self._root.glob("*/versions-*"),
            *self._root.glob("*/*/versions-*"),
        ]
        log_paths = {version_dir.rpartition("/")[0] for version_dir in version_dirs}
        logs = [BatchLog(self.spark, path, StructType()) for path in log_paths]
        superseded_versions = [
            folder for log in logs for folder in log.superseded_folders()
        ]
        stores = set(self.revisions.values())
        superseded_revisions = [
            path
            for store in stores
            for path in store.superseded_folders(earlier_commits)
        ]
        return sorted(superseded_versions + superseded_revisions)

    def _editions(self, name: str) -> list[str]:
        success_markers = Folder(self.spark, self.path(name)).glob("edition-*/_SUCCESS")
        return sorted(marker.removesuffix("/_SUCCESS") for marker in success_markers)
