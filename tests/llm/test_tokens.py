"""Tests for token counts and token files against the tokenizer. Edge-case texts are synthetic."""

import json
import random
import zlib
from itertools import accumulate, combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from marketledger.llm import queries
from marketledger.llm.token_counts import ChunkedCounter, count_document_tokens
from marketledger.llm.token_encoding import BatchEncoder
from marketledger.llm.token_files import read_token_files, write_token_files
from marketledger.llm.token_shards import ShardReader, ShardWriter, pack, unpack
from marketledger.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import documents, prose
from tests.results import rows

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"

TEXT_FRAGMENTS = [
    *[
        "the",
        " the",
        "ΟΔΟΣ",
        "İ",
        "e\u0301",
        "\u0301",
        "'re",
        "'",
        "r",
        "s",
        "123",
        "😀",
        "漢字",
    ],
    *[
        " ",
        "   ",
        "\n",
        "\n\n",
        "\t",
        "\xa0",
        "\x1c",
        "\x0b",
        "!!!",
        ".",
        ",",
        "a" * 70,
        " " * 50,
    ],
    *["<|endoftext|>", "<|endof", "<|startoftext|>", "|>", "\x85", "\u2003", "\u3000"],
]


def make_edge_case_texts(count):
    rng = random.Random(4)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 80))) for _ in range(count)
    ]


def load(vocabulary_cls, name):
    return vocabulary_cls(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )


def encode_token_ids(vocabulary, text):
    return vocabulary.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_chunked_count_matches_full_text_count(name):
    counter = load(ChunkedCounter, name)

    for text in [*make_edge_case_texts(200), "x" * 5000, " " * 3000 + "end"]:
        counts = {counter.count(text, *sizes) for sizes in [(7, 1), (40, 8), (100, 64)]}
        assert counts == {len(encode_token_ids(counter, text))}


def test_chunk_size_grows_only_for_oversized_words(monkeypatch):
    counter = load(ChunkedCounter, BYTE_LEVEL)
    chunk_sizes = []
    original_encode = counter._encode
    monkeypatch.setattr(
        counter,
        "_encode",
        lambda text, start, end: chunk_sizes.append(end - start)
        or original_encode(text, start, end),
    )

    counter.count(prose(1, 5000), 1000, 100)
    assert set(chunk_sizes) == {1100}
    counter.count(f"{prose(1, 5000)} {'x' * 2000} {prose(2, 5000)}", 1000, 100)
    assert 2000 < max(chunk_sizes) < 6000


def test_counts_tokens_in_edge_case_rows(spark):
    input_rows = [
        (None, "é"),
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (4, prose(1, 40_000)),
    ]
    counter = load(ChunkedCounter, BYTE_LEVEL)
    path = resolve_tokenizer_path(BYTE_LEVEL)

    assert rows(count_document_tokens(documents(spark, input_rows), path)) == [
        (doc_id, len((text or "").encode()), len(encode_token_ids(counter, text)))
        for doc_id, text in input_rows
    ]
    assert rows(count_document_tokens(documents(spark, []), path)) == []


@pytest.mark.parametrize(
    "name, prefixed", [(BYTE_LEVEL, 0), (BYTE_LEVEL, 1), (WORD_LEVEL, 0)]
)
def test_batch_encoding_matches_per_text_encoding(name, prefixed):
    definition = json.loads(load(BatchEncoder, name).definition)
    texts = make_edge_case_texts(1000)
    if prefixed:
        definition["pre_tokenizer"]["add_prefix_space"] = True
    encoder = BatchEncoder(json.dumps(definition))

    character_cases = [
        f"{c} {c}{c}. x{c}y\n{c}a{c}, {c}\n" for c in map(chr, range(0x600))
    ]
    for batch in (texts[:100], texts, character_cases, [" ", ""], []):
        lengths, ids = encoder.encode(pa.array(batch, pa.string()))
        assert lengths.tolist() == [
            len(encode_token_ids(encoder, text)) for text in batch
        ]
        assert ids.tolist() == [
            token for text in batch for token in encode_token_ids(encoder, text)
        ]
    assert encoder.encodes_words_alone != prefixed


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 31, 32])
def test_bit_packing_has_exact_size_and_round_trips(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 70_001)

    content = pack(ids, bits)

    assert len(content) == -(-len(ids) * bits // 8)
    assert np.array_equal(unpack(content, bits, len(ids)), ids)
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([1 << bits]), bits)


def test_shard_reader_reads_any_range_and_rejects_truncated_shard():
    ids = np.arange(60) * 131
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, bits=13)
    writer.add_block(pa.array([None, 5]), np.array([3, 8]), ids[:11])
    writer.add_block(pa.array([6]), np.array([49]), ids[11:])
    writer.finish()
    content = stream.getvalue()

    shard = ShardReader(pa.BufferReader(content))

    assert (shard.doc_ids.to_pylist(), shard.edges.tolist()) == (
        [None, 5, 6],
        [0, 3, 11, 60],
    )
    for start, end in combinations_with_replacement(range(61), 2):
        assert np.array_equal(shard.ids(start, end), ids[start:end])
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(content[:-1]))


def test_token_files_contain_all_rows_sorted_by_doc_id(spark):
    input_rows = [
        (None, "first"),
        (0, None),
        (1, ""),
        (2, prose(1, 100_000)),
        (3, "twice"),
        (3, "twice"),
    ]
    input_rows += enumerate(make_edge_case_texts(100), start=4)
    encoder = load(BatchEncoder, WORD_LEVEL)

    result = queries.write_and_describe_tokens(
        documents(spark, input_rows[::-1]).repartition(4)
    )

    encoded = [
        np.array([*encode_token_ids(encoder, text), 1], "<u4") for _, text in input_rows
    ]
    starts = accumulate(map(len, encoded), initial=0)
    assert rows(result) == [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), start, ids in zip(input_rows, starts, encoded)
    ]


def test_ignores_orphan_files_and_does_not_overwrite_committed_corpus(spark, tmp_path):
    (tmp_path / "shard-000000-lost.tokens").write_bytes(b"left by a lost executor")
    write_args = str(tmp_path), resolve_tokenizer_path(WORD_LEVEL), 1

    write_token_files(documents(spark, []), *write_args)

    assert rows(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(Exception, match="already exists"):
        write_token_files(documents(spark, ["late"]), *write_args)


def test_query_flags_only_texts_over_token_limit(spark, tmp_path):
    documents(spark, [" the" * 1024, " the" * 1025]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    counts_df = queries.document_token_counts(spark, tmp_path)

    assert rows(counts_df, "n_tokens", "over_limit") == [(1024, False), (1025, True)]
