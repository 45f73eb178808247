"""Normalize obfuscated spellings and match text against a weighted lexicon."""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc

from marketledger.llm.words import TokenizedTexts

# Map Cyrillic and Greek homoglyphs to the Latin letters they resemble.
_HOMOGLYPHS = str.maketrans(
    "АВЕІЈКМНОРСЅТУХавеіјкмнорсѕтухԁһԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧαεικνορτυχıɡ",
    "abeijkmhopcstyxabeijkmhopcstyxdhwabezhikmnoptyxaeikvoptuxig",
    # Remove soft hyphens and zero-width characters.
    "\u00ad\u200b\u200c\u200d\u2060\ufeff",
)

# Map leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_MAP = str.maketrans(
    "034578@$!",
    "oeastbas1",
)

# "!" counts as a letter only inside a word. Trailing runs of three or more "$" or "@" do not count.
_TOKEN_PATTERN = re.compile(
    r"[@$]{0,2}[^\W_]+(?:(?:[@$]{1,2}|!)[^\W_]+)*(?:[@$]{1,2}(?![@$]))?"
)


def fold(text: str) -> str:
    """Normalize text to lowercase, space-separated words, replacing homoglyphs and leetspeak.

    Accents are preserved because they distinguish words. Numbers without letters are also kept.
    """
    if text.isascii() and text.isalpha():
        return text.lower()
    normalized = unicodedata.normalize("NFKC", text).translate(_HOMOGLYPHS).casefold()
    return " ".join(
        (
            token
            if token.isalpha() or token.strip("@$").isdigit()
            else token.translate(_LEETSPEAK_MAP)
        )
        for token in _TOKEN_PATTERN.findall(normalized)
    )


def fold_texts(texts: pa.Array) -> pa.Array:
    """Apply :func:`fold` to a batch, once per distinct word, adding a space after every word."""
    words = TokenizedTexts.of(texts)
    normalized = map(fold, words.vocabulary.to_numpy(zero_copy_only=False))
    padded_vocab = pa.array(
        [f"{word} " if word else "" for word in normalized], pa.string()
    )
    offsets = pa.array(words.offsets, pa.int32())
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, padded_vocab.take(words.codes)), ""
    )


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases, plus exception phrases that suppress matches inside them.

    Terms match whole words. A term ending in ``*`` matches longer words with that prefix.
    ``midpoint`` is the :meth:`rate` at which a text has a 50% probability of being toxic.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    midpoint: float = 0.02

    def rate(self, terms: Sequence[str], normalized: str) -> float:
        """Return the total weight of ``terms`` divided by the square root of the word count.

        The square root discounts isolated matches in long texts, while making it hard to hide
        abuse with padding.
        """
        return sum(map(self.weights.get, terms)) / math.sqrt(
            max(normalized.count(" "), 1)
        )

    def find(self, normalized: str) -> list[str]:
        """Return the term for each match in a text from :func:`fold_texts`, in a single pass.

        If several terms start at the same word, only the highest-weighted one is returned.
        """
        if not self._automaton:
            return []
        matches, exception_spans = [], []
        text = f" {normalized}"
        for end, entries in self._automaton.iter(_normalize_ambiguous_chars(text)):
            for pattern, term in entries:
                start = end - len(pattern)
                if not _matches_pattern(text[start + 1 : end + 1], pattern):
                    continue
                if term is None:
                    exception_spans.append((start, end))
                elif not (term.endswith("*") and normalized[end] == " "):
                    matches.append((start, self.weights[term], term, end))

        exception_spans.sort()
        exception_starts = [start for start, _ in exception_spans]
        max_exception_ends = [-1, *accumulate((end for _, end in exception_spans), max)]
        best_term_by_start = {
            start: term
            for start, _, term, end in sorted(matches)
            if end > max_exception_ends[bisect_right(exception_starts, start)]
        }
        return list(best_term_by_start.values())

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        terms = [(term, term) for term in sorted(self.weights, key=self.weights.get)]
        for phrase, term in [*terms, *((phrase, None) for phrase in self.exceptions)]:
            if normalized := fold(phrase):
                pattern = (
                    f" {normalized}" if phrase.endswith("*") else f" {normalized} "
                )
                key = _normalize_ambiguous_chars(pattern)
                automaton.add_word(key, (*automaton.get(key, ()), (pattern, term)))
        automaton.make_automaton()
        return automaton


def _normalize_ambiguous_chars(text: str) -> str:
    """Replace "i" and "l" with "1" for automaton lookups, since "1" can represent either."""
    return text.replace("i", "1").replace("l", "1")


def _matches_pattern(hit: str, pattern: str) -> bool:
    """Return whether an automaton hit matches its pattern, treating any "1" in it as a wildcard."""
    return hit == pattern or all(
        char in (expected, "1") for char, expected in zip(hit, pattern)
    )


# Common abusive English terms. Higher weights mean that benign use is rarer.
STARTER_LEXICON = Lexicon(
    weights={
        "asshole": 1.0,
        "bastard": 0.8,
        "bitch": 0.9,
        "cretin": 0.9,
        "dumbass": 1.0,
        "fuck*": 0.8,
        "fuck off": 1.0,
        "fuck you": 1.0,
        "go to hell": 0.8,
        "idiot": 0.9,
        "idiots": 0.9,
        "imbecile": 0.9,
        "jerk": 0.5,
        "kill yourself": 1.0,
        "loser": 0.6,
        "moron": 0.9,
        "morons": 0.9,
        "piece of shit": 1.0,
        "scum": 0.8,
        "scumbag": 1.0,
        "shut up": 0.4,
        "stupid": 0.6,
    },
    exceptions=(
        "bastard sword",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "loser bracket",
        "no stupid questions",
        "soap scum",
    ),
)
