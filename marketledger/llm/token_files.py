"""Write and read a corpus as bit-packed token ids, ordered by ``doc_id``.

Documents are range-partitioned by id. Each task encodes its partition and writes one shard file
(see :mod:`marketledger.llm.token_shards`) with a name unique to the task attempt. A Parquet
manifest, which Spark commits last, lists the valid shards. A lost executor can therefore leave an
orphaned file behind, but cannot corrupt the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketledger.llm.token_encoding import BatchEncoder
from marketledger.llm.token_shards import ShardReader, ShardWriter, min_bit_width
from marketledger.llm.workers import prepare_workers, readable, iter_batch_slices
from marketledger.sources.filesystem import Folder

_SHARD_TYPE = "shard long, file string, n_documents long, n_tokens long"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, eos_id: int
) -> None:
    """Tokenize each text, append ``eos_id``, and write the token ids to a new folder.

    Ids use the minimum bit width for the vocabulary. The folder must be on a file system that both
    Spark and PyArrow can access from every executor, and must not contain a committed corpus.
    At most one shard is written per shuffle partition.

    A null or empty text is stored as just the EOS id. Duplicate rows are preserved. Null document
    ids sort first, and ties are broken by text hash. Other columns are ignored, and empty input
    produces a corpus with no shards. Texts are never truncated or split across shards.
    """
    if not 0 <= eos_id < 1 << 32:
        raise ValueError(f"not a token id: {eos_id}")
    spark = docs.sparkSession
    prepare_workers(spark)
    encoder = BatchEncoder.broadcast(spark, tokenizer_path)
    bits = min_bit_width(max(eos_id, *encoder.value.tokenizer.get_vocab().values()))
    uri = Folder(spark, folder).uri

    def encode_with_eos(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lengths, ids = encoder.value.encode(texts)
        return lengths + 1, np.insert(ids, np.cumsum(lengths), eos_id)

    # The last key lets range partitioning spread a heavily duplicated row across partitions.
    sort_keys = ["doc_id", "text_hash", "input_part"]
    shards = (
        docs.select(F.col("doc_id").cast("long"), readable(F.col("text")).alias("text"))
        .withColumns(
            {"text_hash": F.xxhash64("text"), "input_part": F.spark_partition_id()}
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            lambda batches: _write_shard(batches, uri, bits, encode_with_eos),
            _SHARD_TYPE,
        )
    )
    # An unpartitioned window is safe here because there is only one row per task.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_offset = F.coalesce(F.sum("n_tokens").over(preceding_shards), F.lit(0))
    shards.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each stored document.

    ``start`` is the document's token offset in the corpus. ``ids`` holds its token ids, including
    the EOS id, as little-endian unsigned 32-bit integers.
    """
    prepare_workers(spark)
    uri = Folder(spark, folder).uri
    manifest = spark.read.schema(f"{_SHARD_TYPE}, start long").parquet(
        f"{folder}/manifest"
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(f"{uri}/{shard['file']}", shard["start"])

    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    uri: str,
    bits: int,
    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    blocks = (
        batch[rows] for batch in batches for rows in iter_batch_slices(batch["text"])
    )
    if (first_block := next(blocks, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    file_name = f"shard-{shard_id:06}-{uuid.uuid4().hex}.tokens"
    filesystem, path = FileSystem.from_uri(uri)
    filesystem.create_dir(path)
    with filesystem.open_output_stream(f"{path}/{file_name}") as stream:
        writer = ShardWriter(stream, bits)
        for block in chain([first_block], blocks):
            writer.add_block(block["doc_id"], *encode(block["text"]))
        writer.finish()
    counts = {"n_documents": writer.n_documents, "n_tokens": writer.n_tokens}
    yield pa.RecordBatch.from_pylist([{"shard": shard_id, "file": file_name, **counts}])


def _read_shard(uri: str, start_offset: int) -> Iterator[pa.RecordBatch]:
    filesystem, path = FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as file:
        reader = ShardReader(file)
        for rows in reader.documents_by_block():
            offsets = reader.edges[rows.start : rows.stop + 1]
            documents = np.split(
                reader.ids(offsets[0], offsets[-1]), offsets[1:-1] - offsets[0]
            )
            yield pa.record_batch(
                {
                    "doc_id": reader.doc_ids[rows],
                    "start": start_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.array([ids.tobytes() for ids in documents], pa.binary()),
                }
            )
