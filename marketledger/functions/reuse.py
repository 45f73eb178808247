"""Reusing large column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

T = TypeVar("T")


def built_once(build: Callable[[], T]) -> Callable[[], T]:
    """Remember the expressions that a function without arguments returns.

    Every node of an expression takes several calls into the JVM, which adds up to a second for
    the JSON decoders. A column that names no DataFrame can serve any number of queries.
    """
    remembered = lru_cache(maxsize=1)(lambda context: build())
    return wraps(build)(lambda: remembered(SparkContext.getOrCreate()))
