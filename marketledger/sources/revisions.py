"""Tables that support atomically inserting, replacing and deleting runs across all of them.

A *revision* writes a set of runs to new folders, ``<table>/revision=<id>/snapshot_date=<date>``,
and one *entry* per run to the ``runs`` table. A run's current rows are those in the revision of its
latest entry, so an entry with no rows deletes the run. Nothing is visible until a small manifest
file, the *commit record*, lists the revision's *partitions* (one per day). Readers start from that
record, so they see complete runs in every table even if a writer fails partway through.

Writing a run does not read or rewrite any other run. Only partitions containing replaced runs need
a join on read. :meth:`RevisionStore.tidy` compacts those and limits the partition count per day.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketledger.operators.skew import lookup
from marketledger.session import create_empty_df, run_concurrently
from marketledger.sources.catalog import Dataset, literal, quoted
from marketledger.sources.filesystem import Folder
from marketledger.sources.inputs import ALL_PARTITIONS, Selection
from marketledger.sources.tables import Table

# Table of run entries. Each has run_id, snapshot_date and stored_rows (table name to row count).
RUNS_TABLE = "runs"

_COMMITS, _RECORD = "commits", "parts.json"
_PARTITION_COLUMNS = ["revision", "snapshot_date"]


@dataclass(frozen=True)
class Retention:
    """Compaction thresholds and snapshot retention settings.

    A partition is compacted once more than ``max_replaced_share`` of its rows are replaced. A
    snapshot opened before a job execution stays readable until the next execution ends, or for
    ``earlier_commits`` additional commits.
    """

    max_replaced_share: float = 0.25
    max_parts_per_day: int = 8
    earlier_commits: int = 0


class RevisionPartition(NamedTuple):
    """Metadata for one day of a revision: row counts per table and the replaced row count."""

    revision: str
    day: str
    rows: dict[str, int]
    replaced: int = 0

    @property
    def subfolder(self) -> str:
        """The partition path relative to the table root."""
        return f"revision={self.revision}/snapshot_date={self.day}"

    @property
    def current(self) -> int:
        """The number of rows across all tables that have not been replaced."""
        return sum(self.rows.values()) - self.replaced


@dataclass(frozen=True)
class Snapshot:
    """The state of all tables as of one commit. ``revision`` is empty before the first commit."""

    store: RevisionStore
    revision: str = ""
    parts: Sequence[RevisionPartition] = ()

    def entries(self, partition_filter: Selection = ALL_PARTITIONS) -> DataFrame:
        """Return the latest entry for each selected run, including its ``revision``."""
        return self.read(RUNS_TABLE, self.store.entry_schema, partition_filter)

    def read(
        self,
        table: str,
        schema: StructType,
        partition_filter: Selection = ALL_PARTITIONS,
    ) -> DataFrame:
        """Read a table's current rows with their ``revision``, pruning days before file listing."""
        partitions = [
            partition
            for partition in self.parts
            if partition_filter.has_day(date.fromisoformat(partition.day))
        ]
        return partition_filter.apply(self.read_parts(table, schema, partitions))

    def read_parts(
        self, table: str, schema: StructType, partitions: Sequence[RevisionPartition]
    ) -> DataFrame:
        """Read a table's current rows from the given partitions."""

        def scan(
            name: str, read_schema: StructType, selected: Iterable[RevisionPartition]
        ) -> DataFrame:
            return self.store.scan(
                name, read_schema, [p.subfolder for p in selected if name in p.rows]
            )

        df = scan(
            table,
            schema,
            [partition for partition in partitions if not partition.replaced],
        )
        if partially_replaced := [
            partition for partition in partitions if partition.replaced
        ]:
            days = {partition.day for partition in partially_replaced}
            entries_df = scan(
                RUNS_TABLE,
                self.store.entry_schema,
                (p for p in self.parts if p.day in days),
            )
            latest_df = entries_df.groupBy("run_id").agg(
                F.max("revision").alias("revision")
            )
            current_df = lookup(
                scan(table, schema, partially_replaced),
                latest_df,
                latest_df.columns,
                "left_semi",
            )
            df = df.unionByName(current_df)
        return df


class Revision:
    """An in-progress write transaction. Its runs are not visible until :meth:`commit`."""

    def __init__(self, base: Snapshot) -> None:
        self._base, self._store = base, base.store
        self.name = f"{_number(base.revision) + 1:08d}-{uuid.uuid4().hex[:12]}"
        self._written: Counter[str] = Counter()

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write all rows for one table, record the row count, and return the stored rows."""
        folder = self._new_folder(table)
        observation = Observation()
        # Rebalance to avoid small files while still splitting skewed days. Count after the
        # shuffle so that task retries do not double-count rows.
        rebalanced_df = df.hint("rebalance", "snapshot_date").observe(
            observation, F.count("*").alias("n")
        )
        rebalanced_df.write.mode("append").partitionBy("snapshot_date").parquet(
            folder.path
        )
        subfolders = [
            f"{folder.name}/{name}" for name in folder.names("snapshot_date=*")
        ]
        self._written[table] = observation.get["n"] if subfolders else 0
        return self._store.scan(table, df.schema, subfolders)

    def commit(self, entries_df: DataFrame) -> Snapshot:
        """Atomically replace the rows of the runs in ``entries_df`` with the written rows.

        The commit fails unless the row counts in the entries exactly match the written counts.
        """
        entries_df = self.write(RUNS_TABLE, entries_df.to(self._store.entry_schema))
        written_folders = self._store.folder.child(
            f"{RUNS_TABLE}/revision={self.name}"
        ).names("snapshot_date=*")
        affected_partitions = [
            partition
            for partition in self._base.parts
            if f"snapshot_date={partition.day}" in written_folders
        ]
        if affected_partitions:
            existing_df = self._base.read_parts(
                RUNS_TABLE, self._store.entry_schema, affected_partitions
            )
            entries_df = entries_df.unionByName(
                existing_df.join(entries_df, "run_id", "left_semi")
            )

        row_counts = _count_rows_by_partition(entries_df)
        new_partitions = [
            RevisionPartition(name, day, counts)
            for (name, day), counts in row_counts.items()
            if name == self.name
        ]
        expected_counts = sum(
            (Counter(partition.rows) for partition in new_partitions), Counter()
        )
        if expected_counts != self._written:
            raise RuntimeError(
                f"wrote {dict(self._written)}, but the runs have {dict(expected_counts)}"
            )
        updated_partitions = [
            partition._replace(
                replaced=partition.replaced
                + sum(row_counts[partition.revision, partition.day].values())
            )
            for partition in self._base.parts
        ]
        return self._record(
            [partition for partition in updated_partitions if partition.current]
            + sorted(new_partitions)
        )

    def _record(self, partitions: Sequence[RevisionPartition]) -> Snapshot:
        if self._store.snapshot().revision != self._base.revision:
            raise RuntimeError(
                f"another job has written to {self._store.folder.path} meanwhile"
            )
        content = json.dumps([partition._asdict() for partition in partitions])
        self._new_folder(_COMMITS).write_bytes(_RECORD, content.encode())
        return Snapshot(self._store, self.name, partitions)

    def _new_folder(self, table: str) -> Folder:
        return self._store.folder.child(table).make(f"revision={self.name}")


class RevisionStore:
    """Manages the revisions of a group of tables. Supports only one writer at a time.

    ``dataset`` returns the catalog dataset the tables are published to, or None.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Sequence[str],
        entry_schema: str,
        dataset: Callable[[], Dataset | None] = lambda: None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, str(path))
        self.entry_schema = StructType.fromDDL(entry_schema)
        self._tables = [*tables, RUNS_TABLE]
        self._dataset = dataset

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        return self._load(max(self._committed(), default=""))

    def scan(
        self, table: str, schema: StructType, subfolders: Sequence[str]
    ) -> DataFrame:
        """Read all rows in the given subfolders of a table, including their ``revision``."""
        storage_schema = _add_revision_field(schema)
        root = self.folder.child(table).path
        if not subfolders:
            return create_empty_df(self.spark, storage_schema)
        reader = self.spark.read.schema(storage_schema).option("basePath", root)
        return reader.parquet(*[f"{root}/{name}" for name in subfolders]).select(
            *storage_schema.names
        )

    def tidy(
        self,
        start_snapshot: Snapshot,
        schemas: Mapping[str, StructType],
        retention: Retention,
    ) -> None:
        """Compact partitions, sync the catalog, and delete unreferenced folders.

        Call this at the end of a job execution that began at ``start_snapshot``. Only folders
        written by this process are deleted; :meth:`superseded_folders` lists the rest.
        """
        snapshot = self.snapshot()
        if partitions_to_compact := list(
            _select_partitions_to_compact(snapshot.parts, retention)
        ):
            revision = Revision(snapshot)

            def compact_table(table: str) -> None:
                df = snapshot.read_parts(table, schemas[table], partitions_to_compact)
                revision.write(table, df.drop("revision"))

            run_concurrently(
                self.spark, [partial(compact_table, table) for table in schemas]
            )
            revision.commit(
                snapshot.read_parts(
                    RUNS_TABLE, self.entry_schema, partitions_to_compact
                )
            )

        retained_snapshots = self._since(
            _number(start_snapshot.revision) - retention.earlier_commits
        )
        if dataset := self._dataset():
            self.announce(dataset, retained_snapshots)
        for folder in self._unused(self.folder.own_folders(), retained_snapshots):
            folder.remove_if_own()

    def superseded_folders(self, earlier_commits: int = 0) -> list[str]:
        """List folders not referenced by the latest commit or the ``earlier_commits`` before it."""
        retained_snapshots = self._since(
            _number(self.snapshot().revision) - earlier_commits
        )
        folders = map(self.folder.child, self.folder.glob("*/revision=*"))
        return sorted(
            folder.path for folder in self._unused(folders, retained_snapshots)
        )

    def announce(
        self, dataset: Dataset, retained_snapshots: Sequence[Snapshot] = ()
    ) -> None:
        """Publish the latest of ``retained_snapshots`` (default: the last commit) to a dataset.

        Partitions are registered first, then the single view that all tables are read through is
        switched to the new commit. Queries resolve that view before listing files, so they also
        see a consistent snapshot.
        """
        retained_snapshots = retained_snapshots or [self.snapshot()]
        partitions = [
            partition for snapshot in retained_snapshots for partition in snapshot.parts
        ]
        for table in self._tables:
            if dataset.has(self._relation(table)):
                subfolders = [
                    partition.subfolder
                    for partition in partitions
                    if table in partition.rows
                ]
                dataset.set_partitions(self._relation(table), subfolders)
        if dataset.has(self._relation(RUNS_TABLE)):
            dataset.define_view(
                self._relation("current"),
                f"""SELECT snapshot_date, run_id, max(revision) AS revision
                FROM {dataset.qualified(self._relation(RUNS_TABLE))}
                WHERE revision <= {literal(retained_snapshots[-1].revision)}
                GROUP BY snapshot_date, run_id""",
            )

    def define(self, dataset: Dataset, table: str, schema: StructType) -> str:
        """Register a table's revisions and return the SQL FROM expression for its current rows."""
        for name, table_schema in {
            RUNS_TABLE: self.entry_schema,
            table: schema,
        }.items():
            storage_schema = _add_revision_field(table_schema)
            dataset.define_table(
                self._relation(name),
                storage_schema,
                self.folder.child(name),
                _PARTITION_COLUMNS,
            )
        self.announce(dataset)
        data_table, current_view = (
            dataset.qualified(self._relation(name)) for name in (table, "current")
        )
        return f"{data_table} LEFT SEMI JOIN {current_view} USING (snapshot_date, run_id, revision)"

    def _relation(self, table: str) -> str:
        return f"{self.folder.name}_{table}"

    def _committed(self) -> list[str]:
        record_paths = self.folder.glob(f"{_COMMITS}/revision=*/{_RECORD}")
        return sorted(
            path.split("/")[-2].removeprefix("revision=") for path in record_paths
        )

    def _since(self, min_revision_number: int) -> list[Snapshot]:
        return [
            self._load(name)
            for name in self._committed()
            if _number(name) >= min_revision_number
        ]

    def _load(self, revision: str) -> Snapshot:
        if not revision:
            return Snapshot(self)
        record = self.folder.read_bytes(f"{_COMMITS}/revision={revision}/{_RECORD}")
        return Snapshot(
            self,
            revision,
            [RevisionPartition(**partition) for partition in json.loads(record)],
        )

    def _unused(
        self, folders: Iterable[Folder], retained_snapshots: Sequence[Snapshot]
    ) -> Iterator[Folder]:
        """Yield revision folders, or their day subfolders, that no retained snapshot references."""
        latest_number = max(
            (_number(snapshot.revision) for snapshot in retained_snapshots), default=0
        )
        commit_suffixes = tuple(
            f"/{_COMMITS}/revision={snapshot.revision}"
            for snapshot in retained_snapshots
        )
        referenced = {
            partition.subfolder
            for snapshot in retained_snapshots
            for partition in snapshot.parts
        }
        for folder in folders:
            is_being_written = (
                _number(folder.name.removeprefix("revision=")) > latest_number
            )
            if not (is_being_written or folder.path.endswith(commit_suffixes)):
                days = folder.names("snapshot_date=*")
                unreferenced = [
                    folder.child(day)
                    for day in days
                    if f"{folder.name}/{day}" not in referenced
                ]
                yield from [folder] if len(unreferenced) == len(days) else unreferenced


class RevisionedTable(Table):
    """A table that combines its append-only rows with the runs in a revision store."""

    def __init__(self, store: RevisionStore, path: str, *options) -> None:
        super().__init__(store.spark, path, *options)
        self._revisions = store

    def appended(self) -> DataFrame:
        """Read just the append-only rows, excluding revisioned runs."""
        return super().read()

    def read(
        self,
        partition_filter: Selection = ALL_PARTITIONS,
        as_of: Snapshot | None = None,
    ) -> DataFrame:
        """Read the selected rows from the latest snapshot, or from ``as_of`` if given."""
        snapshot = as_of or self._revisions.snapshot()
        if not snapshot.parts:
            return partition_filter.apply(self.appended())
        revisioned_df = snapshot.read(
            self.name, self.existing_schema(), partition_filter
        ).drop("revision")
        return (
            partition_filter.apply(self.appended()).union(revisioned_df)
            if self.has_files()
            else revisioned_df
        )

    def register(self, dataset: Dataset, name: str | None = None) -> None:
        """Publish the table as a view over its appended rows and its current runs."""
        schema = self.existing_schema()
        appended_table = f"{self.name}_appended"
        super().register(dataset, appended_table)
        sources = [
            dataset.qualified(appended_table),
            self._revisions.define(dataset, self.name, schema),
        ]
        columns = ", ".join(map(quoted, schema.names))
        selects = [f"SELECT {columns} FROM {source}" for source in sources]
        dataset.define_view(name or self.name, " UNION ALL ".join(selects))


def _count_rows_by_partition(
    entries_df: DataFrame,
) -> dict[tuple[str, str], dict[str, int]]:
    """Sum the entries' row counts by revision, day and table, also counting the entries."""
    counts = F.map_concat(
        "stored_rows", F.create_map(F.lit(RUNS_TABLE), F.lit(1).cast("long"))
    )
    totals_df = (
        entries_df.select(*_PARTITION_COLUMNS, F.explode(counts).alias("table", "rows"))
        .filter("rows > 0")
        .groupBy(*_PARTITION_COLUMNS, "table")
        .sum("rows")
    )
    row_counts = defaultdict(dict)
    for revision, day, table, row_count in totals_df.collect():
        row_counts[revision, day.isoformat()][table] = row_count
    return row_counts


def _select_partitions_to_compact(
    partitions: Sequence[RevisionPartition], retention: Retention
) -> Iterator[RevisionPartition]:
    """Yield partitions with too many replaced rows, plus the smallest of each day over the limit.

    To limit write amplification, an additional partition is merged only if it is no larger than
    the combined size of the smaller ones already selected.
    """
    partitions_by_day = defaultdict(list)
    for partition in sorted(partitions, key=lambda partition: partition.current):
        partitions_by_day[partition.day].append(partition)
    for day_partitions in partitions_by_day.values():
        excess_count = len(day_partitions) - retention.max_parts_per_day
        selected_rows = 0
        for index, partition in enumerate(day_partitions):
            is_small = excess_count > 0 and (
                index <= excess_count or partition.current <= selected_rows
            )
            if is_small or partition.replaced > retention.max_replaced_share * (
                partition.current + partition.replaced
            ):
                selected_rows += partition.current
                yield partition


def _add_revision_field(schema: StructType) -> StructType:
    return StructType([*schema]).add("revision", "string")


def _number(revision: str) -> int:
    return int(revision.partition("-")[0] or 0)
