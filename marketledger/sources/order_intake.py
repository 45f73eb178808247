"""Incrementally ingest each order feed and order line file once, in sequentially numbered loads."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.sources.catalog import literal
from marketledger.sources.filesystem import Folder
from marketledger.sources.inputs import Inputs

_TABLES = ("order_feed", "order_lines")

# The file path without its URI scheme and authority, which Spark formats inconsistently.
_FILE_PATH = "regexp_replace(_metadata.file_path, '^[^/]*(//[^/]*)?', '')"


class IncrementalOrderSource:
    """A snapshot of the order feed and order lines, with a manifest of each load's files.

    New files are detected by path, as in a streaming file source, regardless of row timestamps.
    A single-file input also counts as new when it has been rewritten.
    """

    def __init__(self, inputs: Inputs, path: str) -> None:
        self._inputs = inputs
        self.folder = Folder(inputs.spark, path)
        self.feed, self.lines = map(inputs.read, _TABLES)

    def loads(self) -> list[str]:
        """Return the IDs of committed loads, which sort in creation order."""
        return sorted(
            name.removesuffix(".json") for name in self.folder.names("loads/*.json")
        )

    def record_of(self, load_id: str) -> dict:
        """Read a load's manifest: its ingested ``files`` and any additional metadata."""
        return json.loads(self.folder.read_bytes(f"loads/{load_id}.json"))

    def take_new_files(
        self, write_load: Callable[[str, DataFrame, DataFrame], dict | None]
    ) -> None:
        """Ingest any new files with ``write_load(load_id, feed, lines)`` and commit a manifest.

        An interrupted load is never committed; the next load retries its files under a new ID.
        """
        load_ids = self.loads()
        processed_files = {
            tuple(file)
            for load_id in load_ids
            for file in self.record_of(load_id)["files"]
        }
        if new_files := sorted(self._files() - processed_files):
            load_id = f"{len(load_ids) + 1:08d}-{uuid.uuid4().hex[:12]}"
            metadata = (
                write_load(load_id, *self.in_files([path for path, _ in new_files]))
                or {}
            )
            manifest = json.dumps({"files": new_files, **metadata}).encode()
            self.folder.child("loads").write_bytes(f"{load_id}.json", manifest)

    def in_files(self, paths: Collection[str]) -> tuple[DataFrame, DataFrame]:
        """Return the feed rows and order lines in ``paths``, without opening other files."""
        path_literals = ", ".join(map(literal, sorted(paths))) or "NULL"
        file_filter = F.expr(f"{_FILE_PATH} IN ({path_literals})")
        return self.feed.filter(file_filter), self.lines.filter(file_filter)

    def _files(self) -> set[tuple[str, str]]:
        files = set()
        for table, df in zip(_TABLES, (self.feed, self.lines)):
            source = Folder(self._inputs.spark, self._inputs.path(table))
            version = source.stamp() if source.is_file() else ""
            files |= {(urlsplit(uri).path, version) for uri in df.inputFiles()}
        return files


def file_path() -> Column:
    """Return a row's source file path, as expected by :meth:`IncrementalOrderSource.in_files`."""
    return F.expr(_FILE_PATH)
