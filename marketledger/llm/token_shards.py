"""Token shard file format: fixed-width bit-packed blocks with random access.

A shard file has the following sections, with all numbers in little-endian order:

1. Data blocks of whole documents. Each token id takes ``bits`` bits, least significant bit first,
   and each block is padded to a byte boundary.
2. Block index: each block's first token position and byte offset. A sentinel entry marks the end.
3. Document index: each document's id, exclusive end position, and whether its id is non-null.
4. Footer: the block entry count, the document count, ``bits``, and the magic bytes ``TOKS``.

Token positions are relative to the start of the shard.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa

_MAGIC_BYTES = b"TOKS"
_FOOTER = struct.Struct("<QQI4s")
_BLOCK_DTYPE = np.dtype([("position", "<i8"), ("offset", "<i8")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("end", "<i8"), ("has_id", "?")])

# Unpacked bits take a byte each, so ids are converted in batches. Full batches are byte-aligned.
_ID_BATCH_SIZE = 1 << 16


def min_bit_width(max_id: int) -> int:
    """Return the minimum number of bits needed to represent ids up to ``max_id``."""
    return max(max_id.bit_length(), 1)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack token ids using ``bits`` bits per id."""
    if len(ids) and min_bit_width(int(ids.max())) > bits:
        raise ValueError(f"id {ids.max()} does not fit in {bits} bits")
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    id_bytes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    batches = np.split(id_bytes, range(_ID_BATCH_SIZE, len(id_bytes), _ID_BATCH_SIZE))
    bit_batches = (
        np.unpackbits(batch, axis=1, count=bits, bitorder="little") for batch in batches
    )
    return b"".join(
        np.packbits(batch, bitorder="little").tobytes() for batch in bit_batches
    )


def unpack(packed: bytes, bits: int, count: int, bit_offset: int = 0) -> np.ndarray:
    """Unpack ``count`` ids of ``bits`` bits each from ``packed``, starting at ``bit_offset``."""
    # View an overlapping 64-bit word at each byte offset, so every id fits within a single word.
    words = np.ndarray(len(packed), "<u8", packed + bytes(8), strides=1)
    ids = np.empty(count, "<u4")
    for start in range(0, count, _ID_BATCH_SIZE):
        pos = np.arange(start, min(start + _ID_BATCH_SIZE, count)) * bits + bit_offset
        ids[start : start + len(pos)] = (words[pos >> 3] >> (pos & 7).view("<u8")) & (
            1 << bits
        ) - 1
    return ids


class ShardWriter:
    """Appends blocks of documents to a stream. The shard is complete after :meth:`finish`."""

    def __init__(self, stream: BinaryIO, bits: int) -> None:
        self._stream, self._bits = stream, bits
        self._blocks, self._documents = [(0, 0)], []
        self.n_tokens = self.n_documents = 0

    def add_block(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Write a block of documents, given their token counts and concatenated token ids."""
        documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
        documents["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        documents["end"] = self.n_tokens + np.cumsum(lengths)
        packed = pack(token_ids, self._bits)
        self._stream.write(packed)
        self.n_tokens += len(token_ids)
        self.n_documents += len(documents)
        self._documents.append(documents.tobytes())
        self._blocks.append((self.n_tokens, self._blocks[-1][1] + len(packed)))

    def finish(self) -> None:
        """Write the block index, the document index and the footer."""
        self._stream.write(np.array(self._blocks, _BLOCK_DTYPE).tobytes())
        self._stream.write(b"".join(self._documents))
        self._stream.write(
            _FOOTER.pack(len(self._blocks), self.n_documents, self._bits, _MAGIC_BYTES)
        )


class ShardReader:
    """Random-access shard reader that reads only the bytes of the requested tokens.

    Document ``i`` has the id ``doc_ids[i]`` and the tokens from ``edges[i]`` to ``edges[i + 1]``.
    """

    def __init__(self, file: pa.NativeFile) -> None:
        footer_offset = max(file.size() - _FOOTER.size, 0)
        footer = file.read_at(_FOOTER.size, footer_offset)
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC_BYTES):
            raise ValueError("not a complete token shard")
        n_blocks, n_docs, self.bits, _ = _FOOTER.unpack(footer)
        index_size = (
            n_blocks * _BLOCK_DTYPE.itemsize + n_docs * _DOCUMENT_DTYPE.itemsize
        )
        index = file.read_at(index_size, footer_offset - index_size)
        documents = np.frombuffer(
            index, _DOCUMENT_DTYPE, n_docs, n_blocks * _BLOCK_DTYPE.itemsize
        )

        self._file = file
        self._blocks = np.frombuffer(index, _BLOCK_DTYPE, n_blocks)
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.edges = np.concatenate([[0], documents["end"]])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in ``[start, end)``. The range may span documents and blocks."""
        if not 0 <= start <= end <= self.edges[-1]:
            raise IndexError(f"the shard has no positions {start} to {end}")
        positions = self._blocks["position"]
        chunks = [np.empty(0, "<u4")]
        while start < end:
            block = np.searchsorted(positions, start, "right") - 1
            count = int(min(end, positions[block + 1]) - start)
            byte_offset, bit_offset = divmod(
                int(start - positions[block]) * self.bits, 8
            )
            n_bytes = (bit_offset + count * self.bits + 7) // 8
            packed = self._file.read_at(
                n_bytes, int(self._blocks["offset"][block]) + byte_offset
            )
            chunks.append(unpack(packed, self.bits, count, bit_offset))
            start += count
        return np.concatenate(chunks)

    def documents_by_block(self) -> Iterator[slice]:
        """Return a slice of document indices for each block."""
        boundaries = np.searchsorted(self.edges, self._blocks["position"]).tolist()
        return map(slice, boundaries, boundaries[1:])
