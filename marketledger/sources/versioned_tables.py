"""Versioned Parquet tables with atomic commits.

Each version is written to a new folder and becomes visible once Spark writes its ``_SUCCESS``
marker. An interrupted write never corrupts the table, and replaying a version after a stream
restart is idempotent. To keep reads fast, every ``fan_in`` folders spanning the same number of
versions are compacted into one. A process may then delete the superseded folders that it wrote.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketledger.operators.skew import lookup
from marketledger.operators.versions import newest_batch, newest_row
from marketledger.session import create_empty_df
from marketledger.sources.filesystem import Folder
from marketledger.sources.inputs import ALL_PARTITIONS, Selection

# The first and last version (inclusive) stored in a folder.
VersionRange = tuple[int, int]


class BatchLog:
    """An append-only table in which each version's rows are added exactly once.

    With ``by_day``, each version is partitioned by ``snapshot_date``, which must not be null.
    Reads filtered by day then skip listing and opening the files of other days.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        fan_in: int = 16,
        by_day: bool = False,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._fan_in, self._by_day = fan_in, by_day
        self._folder = Folder(spark, self.path)

    def next_version(self) -> int:
        """Return the last committed version plus one, or 0 if there is none."""
        return 1 + max((last for _, last in self._complete()), default=-1)

    def read(
        self,
        among: DataFrame | None = None,
        before: float = math.inf,
        days: Selection = ALL_PARTITIONS,
    ) -> DataFrame:
        """Read the current rows, or the rows that were current ``before`` a given version.

        ``among`` filters the result with a semi join on all of its columns. ``days`` prunes
        partitions and requires a table partitioned by day.
        """
        active_folders = self._live(before).values()
        folders = (
            active_folders
            if days == ALL_PARTITIONS
            else self._day_folders(active_folders, days)
        )
        return self._current(
            _filter_by_keys(days.apply(self._scan(folders)), among), len(active_folders)
        )

    def written(self, version: int) -> DataFrame:
        """Read the rows written by a single version."""
        return self._current(
            self._scan([self._complete()[version, version]]), folders=1
        )

    def commit(self, df: DataFrame, version: int | None = None) -> None:
        """Commit ``df`` as ``version`` (e.g. a micro-batch id), defaulting to the next version."""
        self._commit(df.to(self.schema), version)

    def superseded_folders(self) -> list[str]:
        """List the folders a retention policy can delete, as even a restart will not read them."""
        latest_version = self.next_version() - 1
        older_folders = {
            folder
            for (_, last), folder in self._complete().items()
            if last < latest_version
        }
        return sorted(older_folders - set(self._live(before=latest_version).values()))

    def free(self) -> None:
        """Delete the superseded folders written by this process."""
        superseded = set(self.superseded_folders())
        for folder in self._folder.own_folders():
            if folder.path in superseded:
                folder.remove_if_own()

    def _resolve(self, df: DataFrame) -> DataFrame:
        """Drop rows superseded by a later version when merging folders. A no-op for a log."""
        return df

    def _current(self, df: DataFrame, folders: int) -> DataFrame:
        resolved_df = self._resolve(df) if folders > 1 else df
        return resolved_df.filter("deleted IS NOT TRUE").select(*self.schema.names)

    def _commit(self, changes_df: DataFrame, version: int | None) -> None:
        version = self.next_version() if version is None else version
        self._write(
            (version, version),
            changes_df.withColumn("version", F.lit(version).cast("long")),
        )

        version_count, compaction_size = version + 1, 1
        while version_count % (compaction_size * self._fan_in) == 0:
            compaction_size *= self._fan_in
        if compaction_size > 1:
            first_version = version_count - compaction_size
            folders = [
                folder
                for version_range, folder in self._live(version_count).items()
                if version_range[0] >= first_version
            ]
            self._write((first_version, version), self._resolve(self._scan(folders)))

    def _write(self, version_range: VersionRange, df: DataFrame) -> None:
        writer = df.write
        if self._by_day:
            rebalanced_df = df.withColumn("day", F.col("snapshot_date")).hint(
                "rebalance", "day"
            )
            writer = rebalanced_df.write.partitionBy("day")
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        folder = self._folder.make(
            f"versions-{version_range[0]:08d}-{version_range[1]:08d}-{uuid.uuid4().hex}"
        )
        writer.mode("append").parquet(folder.path)

    def _scan(self, folders: Collection[str]) -> DataFrame:
        storage_schema = (
            StructType([*self.schema]).add("version", "long").add("deleted", "boolean")
        )
        if not folders:
            return create_empty_df(self.spark, storage_schema)
        return self.spark.read.schema(storage_schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _day_folders(
        self, version_folders: Collection[str], days: Selection
    ) -> list[str]:
        return [
            f"{folder}/{name}"
            for folder in version_folders
            for name in Folder(self.spark, folder).names("day=*")
            if days.has_day(date.fromisoformat(name.removeprefix("day=")))
        ]

    def _live(self, before: float = math.inf) -> dict[VersionRange, str]:
        """Return the fewest folders that cover each version below ``before`` exactly once."""
        committed_folders = self._complete()
        active_folders = {}
        for first, last in sorted(
            committed_folders,
            key=lambda version_range: (-version_range[1], version_range[0]),
        ):
            if last < before:
                active_folders[first, last] = committed_folders[first, last]
                before = first
        return active_folders

    def _complete(self) -> dict[VersionRange, str]:
        committed_folders = {}
        for marker in sorted(self._folder.glob("versions-*/_SUCCESS")):
            folder = marker.removesuffix("/_SUCCESS")
            _, first, last, _ = folder.rsplit("-", 3)
            committed_folders[int(first), int(last)] = folder
        return committed_folders


class KeyedTable(BatchLog):
    """A merge-on-read table in which each version upserts or deletes rows by key.

    Only changed keys are written, and reads return the latest version of each key. With
    ``many_per_key``, a key identifies a group of rows that is replaced as a whole. The ``among``
    filter may use only key columns, and a table partitioned by day must include the day in its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        many_per_key: bool = False,
        fan_in: int = 16,
        by_day: bool = False,
    ) -> None:
        super().__init__(spark, path, schema, fan_in, by_day)
        self.key = list(key)
        self._newest = newest_batch if many_per_key else newest_row

    def commit(
        self,
        df: DataFrame,
        version: int | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Upsert the rows in ``df`` and delete the other keys listed in ``deleted``.

        A key may appear in both only if the table uses ``many_per_key``.
        """
        changes_df = df.to(self.schema)
        if deleted is not None:
            tombstones_df = deleted.select(*self.key, F.lit(True).alias("deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._commit(changes_df, version)

    def _resolve(self, df: DataFrame) -> DataFrame:
        return self._newest(df, self.key, ["version"])


def _filter_by_keys(df: DataFrame, among: DataFrame | None) -> DataFrame:
    return (
        df
        if among is None
        else lookup(df, among.distinct(), among.columns, "left_semi")
    )
