"""Batch encoding of texts to token ids, with a word cache to avoid repeated tokenizer calls."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketledger.llm.vocabulary import Vocabulary
from marketledger.llm.words import TokenizedTexts

# The cache uses about 40 bytes per word. It keeps the first words seen and never evicts,
# since frequent words appear early.
_WORD_CACHE_SIZE = 650_000
_MAX_CACHED_WORD_LENGTH = 32

# Latin, Greek and Cyrillic letters, none of which combine with adjacent characters.
_PLAIN_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]

# Normalizers whose effects never cross a whitespace boundary.
_LOCAL_NORMALIZERS = [
    *(
        {"type": name}
        for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

# Pre-tokenizers that split on and discard all whitespace, and separate punctuation from letters.
_WORD_SPLITTERS = [
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]

# This pre-tokenizer preserves whitespace, but always ends a pre-token where whitespace begins.
_BYTE_LEVEL = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}


class BatchEncoder(Vocabulary):
    """Batch encoder whose ids match tokenizing each full text without added special tokens."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and a flat array of all token ids in order."""
        if not self.encodes_words_alone:
            encoded = [self._ids(text) for text in texts.to_pylist()]
            return np.diff(_compute_offsets(encoded)), np.frombuffer(
                b"".join(encoded), np.uint32
            )

        words = TokenizedTexts.with_leading_space(texts)
        token_ids = self._ids_of(words.vocabulary).take(words.codes)
        return (
            np.diff(token_ids.offsets.to_numpy()[words.offsets]),
            token_ids.values.to_numpy(),
        )

    @cached_property
    def encodes_words_alone(self) -> bool:
        """Whether the tokenizer definition guarantees that words encode independently."""
        definition = json.loads(self.definition)
        normalizers = _get_component_steps(definition["normalizer"], "normalizers")
        first, *rest = _get_component_steps(
            definition["pre_tokenizer"], "pretokenizers"
        ) or [{}]
        for token in definition["added_tokens"]:
            content = token["content"]
            if token["rstrip"] or content.isalpha() or re.search(r"[\s.,]", content):
                return False
        if _BYTE_LEVEL.items() <= first.items():
            return not normalizers and not rest
        return (
            first in _WORD_SPLITTERS
            and all(step in _LOCAL_NORMALIZERS for step in normalizers)
            and all(
                step["type"] == "ByteLevel" and not step["add_prefix_space"]
                for step in rest
            )
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids for an array of distinct words, encoding only the cache misses."""
        # Look up the cached words in the input, so the hash table is built on the input only.
        matches = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        indices = np.full(len(words), -1)
        indices[matches[hits]] = np.arange(len(hits))
        new_words = words.filter(indices < 0)
        indices[indices < 0] = np.arange(len(hits), len(words))
        new_ids = self._encode_words(new_words.to_numpy(zero_copy_only=False).tolist())
        token_ids = pa.concat_arrays([self._known_ids.take(hits), new_ids]).take(
            indices
        )

        if free_slots := _WORD_CACHE_SIZE - len(self._known_words):
            is_short = pc.binary_length(new_words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
            to_cache = np.flatnonzero(is_short)[:free_slots]
            self._known_words = pa.concat_arrays(
                [self._known_words, new_words.take(to_cache)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, new_ids.take(to_cache)]
            )
        return token_ids

    def _encode_words(self, words: Sequence[bytes]) -> pa.Array:
        char_map = self._spellings
        tokenize = self.tokenizer.model.tokenize
        spaces = "".join(c for c in map(chr, char_map) if c.isspace())
        letters = "".join(c for c in map(chr, char_map) if c.isalpha())
        is_plain = re.compile(f"[{spaces}]?[{letters}]+").fullmatch

        def encode_word(word: bytes) -> bytes:
            # Fast path: a plain word is a single pre-token, so pass it directly to the model.
            if is_plain(text := word.decode()):
                return array(
                    "I", [t.id for t in tokenize(text.translate(char_map))]
                ).tobytes()
            return self._ids(text)

        encoded = list(map(encode_word, words))
        ids = np.frombuffer(b"".join(encoded), np.uint32)
        return pa.LargeListArray.from_arrays(_compute_offsets(encoded), ids)

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Mapping of letters and leading whitespace to their normalized, pre-tokenized forms."""
        normalizer = self.tokenizer.normalizer
        char_map = {}
        for character in (" ", "\n", *_PLAIN_LETTERS):
            prefix = "a" * character.isalpha()
            sample = f"{prefix}{character}a"
            sample = normalizer.normalize_str(sample) if normalizer else sample
            (pre_token, _), *rest = self.tokenizer.pre_tokenizer.pre_tokenize_str(
                sample
            )
            if not rest:
                char_map[ord(character)] = pre_token[len(prefix) : -1]
        return char_map

    def _ids(self, text: str) -> bytes:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", encoding.ids).tobytes()


def _compute_offsets(encoded: Sequence[bytes]) -> np.ndarray:
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return np.concatenate([[0], np.cumsum(sizes // 4)])


def _get_component_steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []
