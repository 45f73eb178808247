"""Tests for toxic term normalization, matching and learning. The abusive texts are synthetic."""

import random
from collections import Counter
from dataclasses import replace
from itertools import product

import pyarrow as pa
import pytest

from marketledger.llm import queries
from marketledger.llm.toxic_terms import STARTER_LEXICON, Lexicon, fold, fold_texts
from marketledger.llm.toxicity import learn_lexicon, score_toxicity
from tests.llm.corpus import documents, labels, prose
from tests.results import rows


def found(text, lexicon=STARTER_LEXICON):
    return lexicon.find(fold_texts(pa.array([text]))[0].as_py())


@pytest.mark.parametrize(
    "text, term",
    [
        ("You IDIOT!!", "idiot"),
        ("1d10t", "idiot"),
        ("id!ot", "idiot"),
        ("\u0456d\u0456\u043et", "idiot"),
        ("ｍｏｒｏｎ", "moron"),
        ("mo\u200bron", "moron"),
        ("$cum$$$", "scum"),
        ("a$$hole", "asshole"),
        ("1o53r", "loser"),
        ("go\nto,  hell", "go to hell"),
    ],
)
def test_detects_obfuscated_terms(text, term):
    assert found(text) == [term]


def test_digit_one_matches_any_i_or_l_in_long_phrase():
    phrase = "i will kill you"
    choices = [f"{letter}1" if letter in "il" else letter for letter in phrase]
    spellings = ["".join(letters) for letters in product(*choices)]
    term_lexicon = Lexicon({phrase: 1.0})
    exception_lexicon = Lexicon({"kill": 1.0}, exceptions=[phrase])

    assert sum(found(text, term_lexicon) == [phrase] for text in spellings) == 128
    assert not any(found(text, exception_lexicon) for text in spellings)
    assert (
        found("lil ill 1il 111 lll", Lexicon({"lil": 0.5, "ill": 1.0}))
        == ["lil", "ill"] * 2
    )


def test_ignores_partial_words_and_exception_phrases():
    assert found("ioser, oxymoron, a knee-jerk reply and soap scum") == []
    assert found("soap scum, you scum") == ["scum"]
    assert fold("455 for $5, réel") == "455 for $5 réel"


def test_automaton_matches_brute_force():
    lexicon = Lexicon(
        {"a": 1.0, "a b": 2.0, "b*": 0.5, "bb c": 0.7}, exceptions=["c a b", "bb bb"]
    )
    rng = random.Random(1)

    def find_spans(phrase, tokens):
        size = len(phrase.split())
        phrase_tokens = {"b*": "bb"}.get(phrase, phrase).split()
        return [
            (start, start + size)
            for start in range(len(tokens))
            if tokens[start : start + size] == phrase_tokens
        ]

    for _ in range(300):
        tokens = rng.choices(["a", "b", "bb", "c"], k=12)
        exception_spans = [
            span for phrase in lexicon.exceptions for span in find_spans(phrase, tokens)
        ]
        top_term_by_start = {
            start: term
            for term in sorted(lexicon.weights, key=lexicon.weights.get)
            for start, end in find_spans(term, tokens)
            if not any(
                span_start <= start and end <= span_end
                for span_start, span_end in exception_spans
            )
        }
        assert found(" ".join(tokens), lexicon) == [
            top_term_by_start[start] for start in sorted(top_term_by_start)
        ]


def test_score_decreases_with_length_and_handles_edge_case_rows(spark):
    long_text = "word " * 249_999 + "jerk"
    docs_df = documents(
        spark, [(1, "jerk"), (1, "jerk"), (2, long_text), (3, ""), (None, None)]
    )

    assert rows(score_toxicity(docs_df, replace(STARTER_LEXICON, midpoint=0.25))) == [
        (None, 0, 0, []),
        *[(1, pytest.approx(16 / 17), 1, ["jerk"])] * 2,
        (2, pytest.approx(250**-4, rel=1e-6, abs=0), 1, ["jerk"]),
        (3, 0, 0, []),
    ]
    assert rows(score_toxicity(documents(spark, []), Lexicon({}))) == []


def test_learns_toxic_words_and_stems_but_not_incidental_words(spark):
    toxic = [f"{prose(n)} grobnik zlorp quaxx" for n in range(12)]
    toxic += [f"{prose(n)} wrexl{chr(97 + n % 26)}" for n in range(12, 24)]
    toxic += ["bystander grobnik zlorp quaxx"] * 30
    docs_df = documents(spark, [*toxic, *[prose(n) for n in range(100, 400)], None])
    labels_df = labels(spark, [(n, int(n < len(toxic))) for n in range(400)])

    lexicon = learn_lexicon(
        docs_df, labels_df, start=Lexicon({"ba": 0.9, "unmentioned": 0.9})
    )

    assert lexicon.weights["ba"] < 0.2 and lexicon.weights["unmentioned"] == 0.9
    assert len(found("grobnik zlorp quaxx wrexlunseen", lexicon)) == 4
    assert set(found(f"bystander {prose(999, 500)}", lexicon)) == {"ba"}
    assert learn_lexicon(docs_df, labels(spark, [])) is STARTER_LEXICON


def test_learns_all_predictive_words_and_counts_near_duplicates_once(spark):
    toxic = [f"{prose(n)} grobnik zlorp quaxx {'snerv' * (n < 8)}" for n in range(12)]
    toxic += [f"bystander {prose(50)} grobnik {prose(n, 1)}" for n in range(30)]
    docs_df = documents(spark, [*toxic, *[prose(n) for n in range(100, 400)]])
    labels_df = labels(spark, [(n, int(n < len(toxic))) for n in range(400)])

    lexicon = learn_lexicon(docs_df, labels_df, start=Lexicon({}))

    assert set(lexicon.weights) == {"grobnik", "zlorp", "quaxx", "snerv"}


def test_downweights_terms_that_also_occur_in_clean_documents(spark):
    toxic = [f"{prose(n)} grobnik {'zlorp' * (n < 4)}" for n in range(12)]
    clean = [
        f"{prose(100 + n)} {'grobnik' * (n < 6)} {'zlorp' * (n < 1)}"
        for n in range(300)
    ]
    labels_df = labels(spark, [(n, int(n < len(toxic))) for n in range(312)])

    weights = learn_lexicon(
        documents(spark, toxic + clean), labels_df, start=Lexicon({})
    ).weights

    assert weights["grobnik"] == pytest.approx(12 / 19)
    assert 0 < weights["zlorp"] < 0.5 * 4 / 6


def test_held_out_precision_and_recall(spark, data_dir):
    scored_df = queries.document_toxicity(spark, data_dir).filter("held_out")
    labels_df = queries.read_labels(spark, data_dir, "toxic")

    counts = Counter(rows(scored_df.join(labels_df, "doc_id"), "label", "predicted"))

    assert counts[1, 1] / (counts[1, 1] + counts[0, 1]) > 0.85
    assert counts[1, 1] / (counts[1, 1] + counts[1, 0]) > 0.85
