"""Tests for HTML parsing, tree matching and wrapper induction on synthetic sites and pages."""

import html
import random
import re
from functools import cache

import pytest
from pyspark.sql import functions as F

from marketledger.llm import queries, tree_matching
from marketledger.llm.html_extraction import extract_main_text
from marketledger.llm.page_tree import Node, parse_page
from marketledger.llm.tree_matching import match_trees
from marketledger.llm.wrappers import LayoutSlot, extract_page_texts
from tests.llm.corpus import documents, prose
from tests.results import rows

SCHEMA = "page_id long, url string, html string"
NOTICE = prose(99, 200)

LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav><a>{other}</a></nav><main><article>
        <header><h1>{title}</h1></header>{body}<div class="share">{other}</div></article>
        <section id="comments"><article><p>{long}</p></article></section></main>
        <aside>{long}</aside><form><p>{other}</p></form><footer>{other}</footer>""",
    "unnamed": """<div><a>{other}</a></div><div><p>{notice}</p></div>
        <div><div><h1>{title}</h1>{body}<p>Read us daily.</p></div>
        <div><p>{other}</p></div></div>""",
    "title apart": """<div class="page has-sidebar"><div class="x1"><h1>{title}</h1></div>
        <div class="y">{body}<div class="z">{notice}</div></div>
        <div class="w">{other}</div></div>""",
    "meaningless": """<div class="qz"><div class="k">{notice}</div><div class="v">{other}</div>
        </div><div class="j"><div class="xw"><h2>{title}</h2>{body}<div class="f">Subscribe!</div>
        </div></div><div class="b"><a>{other}</a></div>""",
    "wrapped": """<div class="content has-sidebar"><article><h2>{title}</h2>{body}</article>
        <div class="sidebar">{long}</div></div>""",
    "notice apart": """<article><h1>{title}</h1><div><p>Be our guest.</p></div>{body}</article>""",
    "titled site": """<div><h1>Site</h1><p>{notice}</p></div><div><h2>{title}</h2>{body}</div>""",
    "table": """<table><tr><td><a>{other}</a><td><h1>{title}</h1>{body}<tr><td>{notice}</table>""",
}


def article(n):
    return [prose(n, 5), *[prose(100 * n + k, 40) for k in range(2 + n % 3)]]


def make_html_page(layout, n, other=None):
    title, *paragraphs = article(n)
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs) + "</p>"
    fillers = {
        "other": other or prose(-n - 50, 8),
        "long": prose(n + 70, 300),
        "notice": NOTICE,
    }
    return LAYOUTS[layout].format(title=title, body=body, **fillers)


def parse_and_extract(*pages):
    return extract_page_texts([parse_page(source) for source in pages])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_only_article_text(layout):
    texts = parse_and_extract(*[make_html_page(layout, n) for n in range(1, 7)])

    assert [text.split("\n") for text in texts] == [article(n) for n in range(1, 7)]


def test_single_page_retains_unmarked_boilerplate():
    assert "Read us daily." in parse_and_extract(make_html_page("unnamed", 1))[0]


@pytest.mark.parametrize(
    "tagged", ["<main><p>Welcome.</main>", "<article><p>{}</article>"]
)
def test_dominant_variable_slot_overrides_semantic_tag(tagged):
    pages = [
        f"{tagged.format(prose(n + 50, 4))}<div><p>{prose(n)}</div>" for n in range(6)
    ]

    assert (
        sum(text != prose(n) for n, text in enumerate(parse_and_extract(*pages))) == 0
    )


def test_falls_back_to_semantic_tags_when_weights_are_inconclusive():
    tied_pages = [
        f"<article><p>{prose(n)}</article><div><p>{prose(n + 50)}</div>"
        for n in range(6)
    ]
    assert parse_and_extract(*tied_pages) == [prose(n) for n in range(6)]

    titled_pages = [
        f"<article><h1>{n}</h1></article><div><p>{prose(n)}</div>" for n in range(6)
    ]
    assert parse_and_extract(*titled_pages) == [str(n) for n in range(6)]
    assert parse_and_extract(f"<main><p>Alone.</main><div><p>{NOTICE}</div>") == [
        "Alone."
    ]


def test_duplicates_and_shared_sentences_are_not_treated_as_boilerplate():
    duplicates = [make_html_page("semantic", 1, other=f"advert {n}") for n in range(8)]
    assert set(parse_and_extract(*duplicates, make_html_page("semantic", 2))) == {
        "\n".join(article(n)) for n in (1, 2)
    }

    overlapping_pages = [f"<article><p>Hello.<p>{prose(n)}</article>" for n in range(2)]
    assert parse_and_extract(*overlapping_pages) == [
        f"Hello.\n{prose(n)}" for n in range(2)
    ]


@pytest.mark.parametrize(
    "source, text",
    [
        ("<p> a &amp;\n<b>b</b>c&nbsp;&#x1F600; <p><b>d<br><p>e", "a & bc 😀\nd\ne"),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c --><p>a",
            "a",
        ),
        (
            "<article>a<ul><li>b<li>c</ul>d<p hidden>e<p>f <a>g</a></article>",
            "a\nb\nc\nd\nf g",
        ),
        ("</div><![bogus[x]]>1 < 2", "1 < 2"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<nav>only a menu</nav>", ""),
        ("<div>" * 5000 + "<nav>menu</nav><p>deep</p><footer>end</footer>", "deep"),
        (
            '<p>It closed at <span class="share-price">42</span> today.',
            "It closed at 42 today.",
        ),
        ('<div class="with-sidebar"><p>All there is.</div>', "All there is."),
    ],
)
def test_parses_malformed_html_like_a_browser(source, text):
    assert parse_and_extract(source) == [text]


@pytest.mark.parametrize("container", ["main", "div"])
@pytest.mark.parametrize("body_words", [40, 2000])
def test_keeps_all_variable_slots_in_container(container, body_words):
    layout = """<div>Welcome.</div><{0}><h1>{1}</h1><div class="a">{2}</div>
        <div class="b"><p>{3}</div><blockquote>{4}</blockquote></{0}>"""
    sizes = [5, 12, body_words, 9]
    articles = [
        [prose(10 * n + k, size) for k, size in enumerate(sizes)] for n in range(12)
    ]

    texts = parse_and_extract(*[layout.format(container, *parts) for parts in articles])

    assert [text.split("\n") for text in texts] == articles


def test_keeps_article_sections_with_boilerplate_like_ids():
    layout = """<article><h1>{}</h1><section id="related-work"><p>{}</section>
        <h2 id="social-history">{}</h2><p>{}<ul class="related-posts"><li>{}</ul></article>"""
    articles = [[prose(10 * n + k, 20) for k in range(5)] for n in range(12)]

    texts = parse_and_extract(*[layout.format(*parts) for parts in articles])

    assert [text.split("\n") for text in texts] == [parts[:4] for parts in articles]


def test_fully_matches_deeply_nested_and_widely_shifted_trees():
    nested_pages = [f"{'<div>' * 3000}<div>Site.</div><p>{prose(n)}" for n in range(3)]
    assert parse_and_extract(*nested_pages) == [prose(n) for n in range(3)]

    first, second = (
        LayoutSlot("ul", [LayoutSlot(f"li.{n}") for n in range(k, k + 100)])
        for k in (0, 50)
    )
    assert match_trees(first, second)[0] == match_trees(second, first)[0] == 51


@pytest.mark.parametrize(
    "band, width, levels", [(32, 4, 3), (1, 5, 3), (1, 14, 2), (2, 60, 1)]
)
def test_tree_matching_is_maximal(monkeypatch, band, width, levels):
    monkeypatch.setattr(tree_matching, "_FIRST_BAND", band)
    rng = random.Random(2)

    def make_random_tree(node_factory, depth):
        children = [
            make_random_tree(node_factory, depth - 1)
            for _ in range(rng.randint(0, width) if depth else 0)
        ]
        return node_factory(label=rng.choice("aab"), children=children)

    @cache
    def max_match_size(slots, nodes):
        if not slots or not nodes:
            return 0
        child_matches = max_match_size(
            tuple(slots[0].children), tuple(nodes[0].children)
        )
        paired_size = (1 + child_matches) * (
            slots[0].label == nodes[0].label
        ) + max_match_size(slots[1:], nodes[1:])
        return max(
            paired_size,
            max_match_size(slots[1:], nodes),
            max_match_size(slots, nodes[1:]),
        )

    for _ in range(200):
        slot = make_random_tree(LayoutSlot, levels)
        node = make_random_tree(lambda **fields: Node("div", **fields), levels)
        assert match_trees(slot, node)[0] == max_match_size((slot,), (node,))


def test_splits_skewed_host_and_keeps_edge_case_rows(spark):
    skewed_pages = [
        (n, f"https://hot.test/{n}", make_html_page("unnamed", n))
        for n in range(1, 100)
    ]
    duplicates = [(100, "https://hot.test/", make_html_page("semantic", 100))] * 70
    long_html = "<article>" + "<h2>part</h2><p>text</p>" * 5000
    edge_cases = [
        (None, None, "<p>a"),
        (0, "x", None),
        (0, "x://b/", ""),
        *[(0, "x://c/", long_html)] * 2,
    ]

    texts = rows(
        extract_main_text(
            documents(spark, skewed_pages + duplicates + edge_cases, SCHEMA)
        )
    )

    long_text = "\n".join(["part\ntext"] * 5000)
    assert [text for *_, text in texts[:5]] == ["a", "", "", long_text, long_text]
    assert texts[5:] == [
        (n, url, "\n".join(article(n))) for n, url, _ in skewed_pages + duplicates
    ]
    assert rows(extract_main_text(documents(spark, [], SCHEMA))) == []


def test_removes_host_boilerplate_from_duplicate_rows(spark):
    row_counts = {1: 1, 2: 1, 3: 2, 4: 32, 5: 33, 6: 70}
    page_ids = [n for n, count in row_counts.items() for _ in range(count)]
    pages = [
        (n, f"https://site.test/{n}", make_html_page("unnamed", n)) for n in page_ids
    ]

    texts = rows(extract_main_text(documents(spark, pages, SCHEMA)), "page_id", "text")

    assert [n for n, _ in texts] == page_ids
    assert sum(text.split("\n") != article(n) for n, text in texts) == 0


def test_removes_host_boilerplate_from_large_pages(spark):
    pages = [
        (n, f"https://site.test/{n}", make_html_page("unnamed", n)) for n in range(1, 9)
    ]
    script = F.concat(
        F.lit("<script>"), F.repeat(F.lit("x"), 4 << 20), F.lit("</script>")
    )
    large_pages_df = documents(spark, pages, SCHEMA).withColumn(
        "html", F.concat("html", script)
    )

    texts = rows(extract_main_text(large_pages_df), "page_id", "text")

    assert len(texts) == len(pages)
    assert sum(text.split("\n") != article(n) for n, text in texts) == 0


def test_query_extracts_article_element_from_sample_pages(spark, data_dir):
    def extract_expected_text(source):
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", source)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = rows(queries.read_table(spark, data_dir, "pages"))

    assert rows(queries.page_main_text(spark, data_dir)) == [
        (
            page_id,
            url,
            extract_expected_text(source),
            len(extract_expected_text(source)),
        )
        for page_id, url, source in pages
    ]
