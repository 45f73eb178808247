"""Allow or block URLs using glob rules, evaluated together by a bit-parallel automaton.

Each pattern character is one bit of a Shift-And state vector spanning as many 64-bit words as
needed (Baeza-Yates and Gonnet, 1992). Each input byte advances all patterns with a shift and two
masks, vectorized with NumPy over a batch of URLs. There is no backtracking.

A blocklist can have millions of rules, but a URL can only match those for its host and parent
domains. Rules are therefore indexed by domain, and each batch compiles only its candidate rules.
A list that is too large to broadcast is sharded by domain, and URLs are shuffled to their shards.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.llm.documents import text_or_empty
from marketledger.llm.workers import (
    map_texts,
    prepare_workers,
    readable,
    iter_batch_slices,
)
from marketledger.operators.skew import lookup
from marketledger.session import materialize, temporary_steps

# Per-worker memory limit for broadcast rules, and each rule's overhead in bytes beyond its text.
MAX_BROADCAST_BYTES = 64 << 20
_RULE_OVERHEAD = 200

# Target rule count and URL bytes per task when the rules are too large to broadcast.
_RULES_PER_SHARD = 50_000
_URL_BYTES_PER_TILE = 8 << 20

# Maximum rules per automaton, since masks take 64 bytes per rule character.
_RULES_AT_ONCE = 4096

# Number of 64-bit state words advanced per vectorized step.
_WORDS_AT_ONCE = 1 << 16

# Separates host and path in a canonical URL. Neither can contain it.
_SEPARATOR = "#"

_VERDICTS = ("allow", "block")
_RULE_COLUMNS = ["is_fallback", "verdict", "host", "path"]
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``.

    In both fields, ``*`` matches any sequence of characters and ``?`` matches a single character.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in _VERDICTS or _SEPARATOR in self.name:
            raise ValueError(f"not a valid rule: {self.verdict} {self.name}")

    @property
    def name(self) -> str:
        """The rule's display name, such as ``example.org/en/``."""
        return self.host + self.path

    @property
    def length(self) -> int:
        """The rule's specificity, measured as its number of non-wildcard characters."""
        return sum(character not in "*?" for character in self.name)

    @property
    def precedence(self) -> tuple[int, bool, str]:
        """The sort key for matching rules. The rule with the lowest key takes precedence."""
        return -self.length, self.verdict != "block", self.name

    @property
    def domain(self) -> bytes:
        """The domain suffix: the host labels after the last wildcard. May be empty."""
        return re.sub(rb"(?s).*[*?][^.]*\.?", b"", self.host.encode().lower())

    @property
    def pattern(self) -> str:
        """The glob pattern to match against a prefix of a canonical URL."""
        return f"*.{self.host.encode().lower().decode()}{_SEPARATOR}{self.path}"


def classify_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    fallbacks: Iterable[UrlRule] = (),
    default: str = "allow",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``fallback`` for each row.

    The longest matching rule sets the verdict. If none matches, the longest match in ``fallbacks``
    is used, and otherwise ``default``. Ties are broken by preferring block rules, then by name.

    The host follows the first ``://``, with ASCII letters lowercased, and the path excludes any
    query or fragment. Both are empty if the URL is null or has no ``://``. URLs are never
    truncated. Duplicate rows get the same verdict, other columns are ignored, and empty input
    produces no rows. There is no shuffle unless the rules exceed ``MAX_BROADCAST_BYTES``.
    """
    _validate_verdict(default)
    primary = _sort_by_precedence(rules)
    secondary = _sort_by_precedence(fallbacks)
    if (
        sum(_RULE_OVERHEAD + 3 * len(rule.name) for rule in primary + secondary)
        > MAX_BROADCAST_BYTES
    ):
        tiers = {False: primary, True: secondary}
        rule_rows = [
            {"is_fallback": tier, **vars(rule)}
            for tier in tiers
            for rule in tiers[tier]
        ]
        table = pa.Table.from_pylist(rule_rows)
        return classify_urls_by_table(
            pages, pages.sparkSession.createDataFrame(table), default
        )

    outcomes = [
        *({"rule": rule.name, "verdict": rule.verdict} for rule in primary),
        *({"fallback": rule.name, "verdict": rule.verdict} for rule in secondary),
        {"verdict": default},
    ]
    fields = pa.struct(dict.fromkeys(["rule", "verdict", "fallback"], pa.string()))
    index = RuleIndex(primary + secondary)
    rules_bc = pages.sparkSession.sparkContext.broadcast(
        (index, pa.array(outcomes, fields))
    )

    def classify(urls: pa.Array) -> pa.Array:
        index, outcomes = rules_bc.value
        return outcomes.take(index.first_matches(urls.cast(pa.binary()).to_pylist()))

    outcome = map_texts(
        classify, _canonical_url(), "rule string, verdict string, fallback string"
    )
    classified = _split_urls(pages).withColumn("outcome", outcome)
    return classified.select("page_id", "host", "path", "outcome.*")


def classify_urls_by_table(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Like :func:`classify_urls`, but for a rules DataFrame that need not fit on one machine.

    ``rules`` has ``verdict``, ``host``, ``path`` and ``is_fallback``. A null host or path is
    treated as empty, and a null flag as false. Each distinct URL is routed to the shards with rules
    for its domains. To handle skew, a domain with many rules is split across shards, and a shard
    with many URLs is salted into tiles, each with a copy of its rules.
    """
    _validate_verdict(default)
    prepare_workers(pages.sparkSession)
    urls = _split_urls(pages).withColumn("url", readable(_canonical_url()))
    with temporary_steps():
        sharded_urls, sharded_rules = _assign_shards(
            urls.select("url", "host").distinct(), rules
        )
        n_tiles = F.ceil(F.sum(F.octet_length("url")) / _URL_BYTES_PER_TILE)
        tile_counts = sharded_urls.groupBy("shard").agg(n_tiles.alias("tiles"))
        tile_exprs = F.pmod(F.xxhash64("url"), "tiles"), F.explode(
            F.expr("sequence(0, tiles - 1)")
        )
        sharded_urls, sharded_rules = (
            lookup(df, tile_counts, ["shard"]).withColumn("tile", tile)
            for df, tile in zip((sharded_urls, sharded_rules), tile_exprs)
        )
        urls_and_rules = sharded_urls.unionByName(
            sharded_rules, allowMissingColumns=True
        )
        matches = urls_and_rules.groupBy("shard", "tile").applyInArrow(
            _match_rules_in_tile,
            "url string, is_fallback boolean, rank long, allows boolean, name string",
        )
        best = F.min(F.struct(*matches.drop("url").columns)).alias("best")
        best_matches = materialize(matches.groupBy("url").agg(best), outlive_block=True)
    return lookup(urls, best_matches, ["url"], "left").selectExpr(
        *["page_id", "host", "path"],
        "if(best.is_fallback, NULL, best.name) AS rule",
        f"nvl2(best, if(best.allows, 'allow', 'block'), '{default}') AS verdict",
        "if(best.is_fallback, best.name, NULL) AS fallback",
    )


def _assign_shards(urls: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign each ``url`` to every ``shard`` with candidate rules, and each rule to one shard."""
    host = _lowercase_host(readable(F.col("host")))
    rules = materialize(
        rules.select(
            F.col("is_fallback").eqNullSafe(True).alias("is_fallback"),
            *[readable(F.col(name)).alias(name) for name in _RULE_COLUMNS[1:]],
            F.regexp_replace(host, r"(?s)^.*[*?][^.]*\.?", "").alias("domain"),
        )
    )
    n_rules, max_labels = rules.agg(
        F.count("*"), F.max(F.size(F.split("domain", r"\.")))
    ).first()
    n_salts = F.ceil(F.count("*") / _RULES_PER_SHARD).alias("parts")
    domains = rules.groupBy("domain").agg(n_salts)
    n_shards = n_rules // _RULES_PER_SHARD + 1
    shard = F.pmod(F.hash("domain") + F.col("part"), n_shards).alias("shard")

    labels = F.split(readable(F.col("host")), r"\.")
    counts = F.sequence(F.lit(0), F.least(F.size(labels), F.lit(max_labels or 0)))
    url_domains = urls.select(
        "url", labels.alias("labels"), F.explode(counts).alias("count")
    ).selectExpr(
        "url",
        "array_join(slice(labels, size(labels) - count + 1, count), '.') AS domain",
    )
    all_salts = F.expr("explode(sequence(0, parts - 1))")
    rule_hash = F.xxhash64("host", "path")
    salted_urls = lookup(url_domains, domains, ["domain"]).withColumn("part", all_salts)
    salted_rules = lookup(rules, domains, ["domain"]).withColumn(
        "part", F.pmod(rule_hash, "parts")
    )
    return materialize(salted_urls.select("url", shard)), salted_rules.select(
        *_RULE_COLUMNS, shard
    )


def _match_rules_in_tile(tile: pa.Table) -> pa.Table:
    """Return each matched URL in a tile with the precedence of its best matching rule."""
    url_rows = tile.filter(tile["url"].is_valid())
    rules = tile.filter(tile["url"].is_null())
    rule_rows = zip(*[rules[name].to_pylist() for name in _RULE_COLUMNS])
    ranks = {
        (is_fallback, rule := UrlRule(*fields)): (is_fallback, *rule.precedence)
        for is_fallback, *fields in rule_rows
    }
    ranked = sorted(ranks, key=ranks.get)
    index = RuleIndex([rule for _, rule in ranked])
    urls = url_rows["url"].combine_chunks().sort()
    matches = [
        (url, *ranks[ranked[rule_id]])
        for batch in (
            urls[rows].cast(pa.binary()).to_pylist() for rows in iter_batch_slices(urls)
        )
        for url, rule_id in zip(batch, index.first_matches(batch))
        if rule_id < len(ranked)
    ]
    text, flag = pa.string(), pa.bool_()
    fields = {
        "url": text,
        "is_fallback": flag,
        "rank": pa.int64(),
        "allows": flag,
        "name": text,
    }
    return pa.Table.from_struct_array(pa.array(matches, pa.struct(fields)))


def _split_urls(pages: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", n)
        for n in (1, 2)
    )
    return pages.select(
        "page_id", _lowercase_host(host).alias("host"), path.alias("path")
    )


def _canonical_url() -> Column:
    return F.concat(F.lit("."), "host", F.lit(_SEPARATOR), "path")


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def _validate_verdict(verdict: str) -> None:
    if verdict not in _VERDICTS:
        raise ValueError(f"not a verdict: {verdict}")


def _sort_by_precedence(rules: Iterable[UrlRule]) -> list[UrlRule]:
    return sorted(set(rules), key=lambda rule: rule.precedence)


class RuleIndex:
    """Indexes rules by domain to find the first rule that matches a canonical URL."""

    def __init__(self, rules: Sequence[UrlRule]) -> None:
        self._patterns = [rule.pattern for rule in rules]
        self._by_domain: dict[bytes, list[int]] = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            self._by_domain[rule.domain].append(rule_id)
        self._for_any_host = self._by_domain.pop(b"", [])
        self._most_labels = max(
            (domain.count(b".") + 1 for domain in self._by_domain), default=0
        )

    def first_matches(self, urls: Sequence[bytes]) -> np.ndarray:
        """Return the index of each URL's first matching rule, or the rule count if none matches."""
        hosts = {url.partition(_SEPARATOR.encode())[0] for url in urls}
        domains = {domain for host in hosts for domain in self._domains_of(host)}
        candidate_ids = sorted(
            n for domain in domains for n in self._by_domain.get(domain, ())
        )

        best_ids = np.full(len(urls), len(self._patterns))
        for rule_ids in (self._for_any_host, candidate_ids):
            for start in range(0, len(rule_ids), _RULES_AT_ONCE):
                batch = rule_ids[start : start + _RULES_AT_ONCE]
                matches = _compile_globs(
                    tuple(self._patterns[n] for n in batch)
                ).first_matches(urls)
                best_ids = np.minimum(
                    best_ids, np.array([*batch, len(self._patterns)])[matches]
                )
        return best_ids

    def _domains_of(self, host: bytes) -> Iterator[bytes]:
        labels = host.rsplit(b".", self._most_labels)[1:]
        return (b".".join(labels[start:]) for start in range(len(labels)))


class GlobAutomaton:
    """Finds the first of many glob patterns that matches a prefix of a string.

    A pattern has a start state and one state per byte or ``?``. A ``*`` adds a self-loop to the
    preceding state. Wildcards never match the separator between host and path.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        n_states = sum(
            len(pattern.replace("*", "").encode()) + 1 for pattern in patterns
        )
        n_words = n_states // 64 + 1
        self._enters, self._stays = np.zeros((2, 256, n_words), np.uint64)
        self._initial, self._accepting = np.zeros((2, n_words), np.uint64)

        byte_values = np.arange(256)
        not_separator = byte_values != ord(_SEPARATOR)
        is_continuation = (byte_values & 0xC0) == 0x80
        state, final_states = -1, []
        for pattern in patterns:
            state += 1
            _set_bit(self._initial, ..., state)
            for byte in pattern.encode():
                if byte == ord("*"):
                    _set_bit(self._stays, not_separator, state)
                    continue
                state += 1
                if byte == ord("?"):
                    # A UTF-8 character is a leading byte followed by any continuation bytes.
                    _set_bit(self._enters, not_separator & ~is_continuation, state)
                    _set_bit(self._stays, is_continuation, state)
                else:
                    _set_bit(self._enters, byte, state)
            _set_bit(self._accepting, ..., state)
            final_states.append(state)
        self._last_states = np.array(final_states, np.int64)

    def first_matches(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return each string's first matching pattern index, or the pattern count if none match."""
        pattern_ids = np.empty(len(strings), np.int64)
        longest_first = np.argsort([-len(string) for string in strings])
        batch_size = max(_WORDS_AT_ONCE // len(self._initial), 1)
        for start in range(0, len(strings), batch_size):
            rows = longest_first[start : start + batch_size]
            accepted = (
                self._states_reached([strings[row] for row in rows]) & self._accepting
            )
            bits = np.unpackbits(accepted.view(np.uint8), axis=1, bitorder="little")
            lowest_set_bit = np.where(
                accepted.any(axis=1), bits.argmax(axis=1), bits.shape[1]
            )
            pattern_ids[rows] = np.searchsorted(self._last_states, lowest_set_bit)
        return pattern_ids

    def _states_reached(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return a bitmask of visited states per string. Input must be sorted longest first."""
        lengths = np.array([len(string) for string in strings])
        offsets = np.cumsum(lengths) - lengths
        buffer = np.frombuffer(b"".join(strings), np.uint8)
        active = np.tile(self._initial, (len(strings), 1))
        visited, n_remaining = active.copy(), len(strings)
        for position in range(lengths[0]):
            while lengths[n_remaining - 1] <= position:
                n_remaining -= 1
            active = active[:n_remaining]
            byte = buffer[offsets[:n_remaining] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active = (shifted & self._enters[byte]) | (active & self._stays[byte])
            if not active.any():
                break
            visited[:n_remaining] |= active
        return visited


_compile_globs = lru_cache(maxsize=16)(GlobAutomaton)


def _set_bit(masks: np.ndarray, rows, state: int) -> None:
    masks[rows, state // 64] |= np.uint64(1 << state % 64)
