"""Tests for the glob automaton against regular expressions, and for classifying synthetic URLs."""

import random
import re
from fnmatch import fnmatchcase

import pytest

from marketledger.llm import queries, url_filter
from marketledger.llm.url_filter import (
    GlobAutomaton,
    UrlRule,
    classify_urls,
    classify_urls_by_table,
)
from tests.llm.corpus import documents
from tests.results import assert_results_equal, make_df, rows, run_sql

SCHEMA = "page_id long, url string"


@pytest.mark.parametrize("count", [0, 1, 300])
def test_automaton_returns_first_matching_pattern(count):
    rng = random.Random(count)
    patterns = [
        "".join(rng.choices("aabbé😀#*?", k=rng.randint(6, 12))) for _ in range(count)
    ]
    patterns += ["ab" * 70 + "*é"][:count]
    strings = [
        "".join(rng.choices("aabbé😀#", k=rng.randint(0, 16))) for _ in range(2000)
    ]
    strings += ["ab" * 75 + "é", "ab" * 69 + "é"]
    regexes = [
        re.compile(p.replace("*", "[^#]*").replace("?", "[^#]")) for p in patterns
    ]

    actual = GlobAutomaton(patterns).first_matches(
        [string.encode() for string in strings]
    )

    assert actual.tolist() == [
        next(
            (n for n, pattern in enumerate(regexes) if pattern.match(string)),
            len(patterns),
        )
        for string in strings
    ]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.NET/en/X?q": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/#x": ("badexample.net", "/en/", "net/", "block"),
        "https://example.net?/en/": ("example.net", "", None, "allow"),
        "https://example.net:80/": ("example.net:80", "/", None, "allow"),
        "https://É.example/a.net/://net/": (
            "É.example",
            "/a.net/://net/",
            None,
            "allow",
        ),
        "https://casino.example.org/fr/": (
            "casino.example.org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        "https://casino.example.org/es/": ("casino.example.org", "/es/", None, "block"),
        "https://example.org/casino": ("example.org", "/casino", None, "allow"),
        "://net/" + "x" * 20_000: ("net", "/" + "x" * 20_000, "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }

    classified_df = classify_urls(
        documents(spark, cases, SCHEMA), queries.URL_RULES, queries.URL_FALLBACKS
    )

    assert [row[1:5] for row in rows(classified_df)] == list(cases.values())


def test_prefers_block_rule_on_tie_and_keeps_edge_case_rows(spark):
    rules = [UrlRule("allow", "a.test", "/"), UrlRule("block", "test", "/a?/")]
    pages_df = documents(
        spark, [(None, "x://a.test/ab/")] * 2 + [(1, "x://other/")], SCHEMA
    )

    assert rows(
        classify_urls(pages_df, rules, default="block"), "page_id", "rule", "verdict"
    ) == [
        *[(None, "test/a?/", "block")] * 2,
        (1, None, "block"),
    ]
    assert rows(classify_urls(documents(spark, [], SCHEMA), [])) == []


def test_large_blocklist_matches_brute_force(spark):
    rng = random.Random(1)
    rules = [UrlRule("block", f"site{n}.test") for n in range(195_000)]
    rules += [UrlRule("allow", "site7.test", f"/{n}/") for n in range(5000)]
    host_patterns = [
        "test",
        "*.site9.test",
        "Site?2.test",
        "w*e5.test",
        "site3.te*",
        "a.b.site4.test",
        "",
    ]
    rules += [UrlRule("allow", host, "/1") for host in host_patterns]
    site_ids = [*range(14), *rng.sample(range(400_000), 20)]
    page_hosts = [
        f"{subdomain}site{n}.test"
        for n in site_ids
        for subdomain in ("", "www.", "a.b.")
    ]
    host_path_pairs = [(host, f"/{rng.choice([1, 12, 4999])}/x") for host in page_hosts]
    host_path_pairs += [
        ("", ""),
        ("site1.test.", "/1"),
        ("." * 3000 + "site1.test", "/"),
    ]

    def classify_brute_force(host, path):
        matching_rules = [
            rule
            for rule in rules
            if (host.endswith(rule.host) or rule.host in host_patterns)
            and fnmatchcase(f".{host}", f"*.{rule.host.lower()}")
            and path.startswith(rule.path)
        ]
        best_rule = min(
            matching_rules,
            key=lambda r: (-r.length, r.verdict != "block", r.name),
            default=None,
        )
        return (best_rule.name, best_rule.verdict) if best_rule else (None, "allow")

    pages_df = documents(
        spark, [f"https://{host}{path}" for host, path in host_path_pairs], SCHEMA
    )

    assert [row[3:5] for row in rows(classify_urls(pages_df, rules))] == [
        classify_brute_force(*pair) for pair in host_path_pairs
    ]


def test_sharded_classification_matches_broadcast_classification(spark, monkeypatch):
    rng = random.Random(2)
    verdicts = ["allow", "block"]
    host_patterns = [
        "",
        "test",
        "*.s1.test",
        "S?2.test",
        "s3.te*",
        "é.test",
        "a.b.s4.test",
        "s5.test.",
    ]
    rules = [UrlRule(rng.choice(verdicts), host, "/1") for host in host_patterns]
    rules += [
        UrlRule(rng.choice(verdicts), f"s{n}.test", f"/{n % 3}") for n in range(40)
    ]
    rules += [
        UrlRule(rng.choice(verdicts), "hot.test", f"/{n % 30}") for n in range(45)
    ]
    fallbacks = [
        UrlRule("block", "*", "/2*"),
        UrlRule("allow", "hot.test", "/3/longer"),
    ]
    page_hosts = [
        f"{subdomain}s{n}.test" for n in range(50) for subdomain in ("", "A.b.")
    ]
    page_hosts += ["hot.test"] * 100 + ["", "é.test", "s5.test.", "." * 500 + "s1.test"]
    urls = [f"x://{host}/{rng.randrange(35)}/longer" for host in page_hosts * 3]
    pages_df = documents(spark, [*urls, None, "", *[(None, urls[0])] * 2], SCHEMA)
    expected = classify_urls(pages_df, rules, fallbacks, "block").toArrow()
    limits = {
        "MAX_BROADCAST_BYTES": 1000,
        "_RULES_PER_SHARD": 16,
        "_URL_BYTES_PER_TILE": 2000,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(url_filter, name, limit)
    monkeypatch.delattr(url_filter, "map_texts")

    assert_results_equal(classify_urls(pages_df, rules, fallbacks, "block"), expected)
    assert len(set(rows(expected, "rule", "fallback"))) > 40


@pytest.mark.parametrize("repeats, verdict", [(0, "allow"), (2, "block")])
def test_rules_table_may_be_empty_or_contain_nulls_and_duplicates(
    spark, repeats, verdict
):
    rule_rows = [("block", "a", None, None)] * repeats
    rules_df = make_df(
        spark,
        rule_rows,
        "verdict string, host string, path string, is_fallback boolean",
    )

    classified_df = classify_urls_by_table(
        documents(spark, ["x://a/b", None], SCHEMA), rules_df
    )

    assert rows(classified_df, "page_id", "verdict") == [(0, verdict), (1, "allow")]


def test_query_matches_reference_sql(spark, data_dir):
    classified_df = queries.url_verdicts(spark, data_dir).drop("verdict", "fallback")

    assert_results_equal(
        classified_df, run_sql(queries.DECIDING_URL_RULES_SQL, data_dir)
    )
