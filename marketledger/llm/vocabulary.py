"""Broadcast a ``tokenizers`` JSON file, so executors do not need access to the file itself."""

from __future__ import annotations

import os
from functools import cached_property
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer


class Vocabulary:
    """A tokenizer definition, parsed once per process."""

    def __init__(self, definition: str) -> None:
        self.definition = definition

    def __reduce__(self):
        return type(self), (self.definition,)

    @classmethod
    def broadcast(cls, spark: SparkSession, path: str) -> Broadcast:
        """Read a local tokenizer JSON file (typically a few megabytes) and broadcast it."""
        return spark.sparkContext.broadcast(cls(Path(path).read_text(encoding="utf-8")))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, with truncation and padding disabled."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)
