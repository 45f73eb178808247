"""Spark session configuration, checkpointing and helpers for running actions."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketledger.sources.filesystem import Folder

T = TypeVar("T")

RUNTIME_DEFAULTS = {
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A task with a join and several aggregations holds about 30 times its input size in memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Accept JSON objects with duplicate keys, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streams never drop late rows, so their state must be stored on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streams checkpoint in every micro-batch, so let Spark clean up unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs run many short queries, so minimize per-query overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    # Disable the relation cache so sessions don't reuse a table's stale file listing and schema.
    "spark.sql.filesourceTableRelationCacheSize": "0",
}

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Maximum on-disk bytes of the largest input per initial shuffle partition.
INPUT_BYTES_PER_PARTITION = 8 << 20

_BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"
SMALL_BROADCAST_BYTES = 256 << 10

# Directories to clean up for each active temporary_steps() scope, innermost scope last.
_active_checkpoint_scopes: ContextVar[tuple[list[Folder], ...]] = ContextVar(
    "open_blocks", default=()
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Omit ``master`` under spark-submit."""
    builder = SparkSession.builder.appName("marketledger")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_DEFAULTS, **(settings or {})}).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime defaults that the jobs rely on without overriding existing settings."""
    defaults = dict(RUNTIME_DEFAULTS)
    num_cores = spark.sparkContext.defaultParallelism
    if _is_local(spark):
        # In local mode, one shuffle partition per core is enough to keep every core busy.
        defaults["spark.sql.shuffle.partitions"] = str(num_cores)
        defaults["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "64k"
        # With so few partitions, a hot key never reaches Spark's default skew thresholds.
        defaults["spark.sql.adaptive.skewJoin.skewedPartitionFactor"] = "2"
        defaults["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"] = "8m"
        defaults["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = "8m"
        # Listing a few years of daily partitions on the driver is faster than one task for each.
        defaults["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "1024"
    elif spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        # AQE coalesces small partitions but never adds more, so start with a high count.
        defaults[_INITIAL_PARTITIONS] = str(max(2048, 4 * num_cores))
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def scale_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the initial shuffle partition count with the input size to keep task size bounded.

    The count is never lowered, since AQE coalesces the partitions of small shuffles.
    """
    current = spark.conf.get(
        _INITIAL_PARTITIONS, spark.conf.get("spark.sql.shuffle.partitions")
    )
    if (required := math.ceil(input_bytes / INPUT_BYTES_PER_PARTITION)) > int(current):
        spark.conf.set(_INITIAL_PARTITIONS, str(required))


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the auto-broadcast join threshold at ``SMALL_BROADCAST_BYTES``.

    Spark estimates table size from compressed files, and stored pages are many times larger once
    decompressed. A job with many joins would also rebroadcast via the driver for each join.
    """
    original_threshold = spark.conf.get(_BROADCAST_THRESHOLD, None)
    if _parse_byte_size(spark.conf.get(_BROADCAST_THRESHOLD)) <= SMALL_BROADCAST_BYTES:
        yield
        return
    spark.conf.set(_BROADCAST_THRESHOLD, str(SMALL_BROADCAST_BYTES))
    try:
        yield
    finally:
        if original_threshold is None:
            spark.conf.unset(_BROADCAST_THRESHOLD)
        else:
            spark.conf.set(_BROADCAST_THRESHOLD, original_threshold)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="marketledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, outlive_block: bool = False, reader: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Prefer this to :func:`checkpoint` in loops.

    A checkpoint inherits its plan's size estimate. Joins multiply estimates, so over a dozen
    iterations they grow to millions of digits and planning stalls. Parquet reports its actual size.
    Each call writes to a new directory, which is deleted when the innermost :func:`temporary_steps`
    scope exits (its parent with ``outlive_block``), or at application exit if there is none.
    The result is bound to the ``reader`` session, which defaults to the session of ``rows``.
    """
    spark = rows.sparkSession
    scopes = _active_checkpoint_scopes.get()
    temp_dir = Folder(spark, get_shared_dir(spark)).new_temporary("step")
    if cleanup_scopes := scopes[:-1] if outlive_block else scopes:
        cleanup_scopes[-1].append(temp_dir)
    rows.write.mode("append").parquet(temp_dir.path)
    return (reader or spark).read.schema(rows.schema).parquet(temp_dir.path)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete the directories that :func:`materialize` created within this scope."""
    temp_dirs: list[Folder] = []
    token = _active_checkpoint_scopes.set((*_active_checkpoint_scopes.get(), temp_dirs))
    try:
        yield
    finally:
        _active_checkpoint_scopes.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove_if_own()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that Catalyst can optimize as an empty relation."""
    return spark.range(0).limit(0).select().to(schema.toNullable())


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so none waits on another's straggler tasks."""
    with ThreadPoolExecutor() as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def _parse_byte_size(size_str: str) -> int:
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", size_str.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
