"""Minimal file operations for tables, on any file system available to the session.

Deletion is limited to new directories created by this process. Cleaning up after earlier
executions is left to a retention policy.
"""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from copy import copy

from pyspark.sql import SparkSession

# Directories created by this process and not yet deleted.
_made: set[str] = set()


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._root = self._hadoop.Path(path)
        self._fs = self._root.getFileSystem(self._settings)

    @property
    def uri(self) -> str:
        """The fully qualified, encoded URI, for non-Hadoop readers."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    @property
    def path(self) -> str:
        """The fully qualified path, in the format Spark expects."""
        return self._fs.makeQualified(self._root).toString()

    @property
    def name(self) -> str:
        """The final path component."""
        return self._root.getName()

    def child(self, name: str) -> Folder:
        """Return a handle to a subdirectory."""
        subfolder = copy(self)
        subfolder._root = self._hadoop.Path(self._root, name)
        return subfolder

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._root)

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths matching a glob pattern under this directory."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def names(self, pattern: str) -> list[str]:
        """Return the base name of each path matched by :meth:`glob`."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def holds(self, pattern: str) -> bool:
        """Return whether any entry under this directory matches a glob pattern."""
        return len(self._matches(pattern)) > 0

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._fs.isFile(self._root)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._root).getLength()

    def stamp(self) -> str:
        """Return a fingerprint of the file's size and modification time, to detect rewrites."""
        status = self._fs.getFileStatus(self._root)
        return f"{status.getLen()}@{status.getModificationTime()}"

    def partition_columns(self) -> list[str]:
        """Infer the partition columns from the directory layout."""
        columns, parent = [], self._root
        while partition_dirs := self._matches("*=*", parent):
            parent = partition_dirs[0].getPath()
            columns.append(parent.getName().partition("=")[0])
        return columns

    def read_bytes(self, name: str) -> bytes:
        """Read a small metadata file."""
        with closing(self._fs.open(self._hadoop.Path(self._root, name))) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small metadata file atomically, so readers never see a partial write."""
        temp_path = self._hadoop.Path(self._root, f"_draft-{uuid.uuid4().hex}")
        with closing(self._fs.create(temp_path)) as stream:
            stream.write(bytearray(content))
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._settings
        )
        context.rename(temp_path, self._hadoop.Path(self._root, name), options)

    def make(self, name: str) -> Folder:
        """Create a subdirectory that this process may later delete. It must not already exist."""
        subfolder = self.child(name)
        if subfolder.exists():
            raise FileExistsError(f"{subfolder.path} exists already")
        self._fs.mkdirs(subfolder._root)
        _made.add(subfolder.path)
        return subfolder

    def new_temporary(self, prefix: str) -> Folder:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_folder = self.make(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.deleteOnExit(temp_folder._root)
        return temp_folder

    def own_folders(self) -> list[Folder]:
        """Return the subdirectories created by this process, at any depth."""
        prefix = f"{self.path}/"
        return [
            self.child(path) for path in sorted(_made.copy()) if path.startswith(prefix)
        ]

    def remove_if_own(self) -> None:
        """Delete the directory if this process created it or its direct parent."""
        path = self.path
        if path in _made or path.rpartition("/")[0] in _made:
            self._fs.delete(self._root, True)
            self._fs.cancelDeleteOnExit(self._root)
            _made.discard(path)

    def _matches(self, pattern: str, parent=None):
        escaped_root = re.sub(
            r"([\\*?\[\]{}])", r"\\\1", (parent or self._root).toString()
        )
        return self._fs.globStatus(self._hadoop.Path(f"{escaped_root}/{pattern}")) or []
