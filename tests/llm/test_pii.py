"""PII tagging tests. All names, addresses, numbers and credentials are synthetic."""

import itertools
import random
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siteops.llm.pii import PiiTagger
from siteops.llm.pii_patterns import Span, pattern_spans
from siteops.llm.skip_chain import Graph, SkipChainCRF
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_multiset,
    documents,
)


def find_reference_matches(text):
    def extract_digits(match):
        return [int(digit) for digit in re.sub("[^0-9]", "", match)]

    def is_luhn_valid(digits):
        doubled = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
        return (
            sum(doubled[d] if i % 2 else d for i, d in enumerate(digits[::-1])) % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 14 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 10 <= len(extract_digits(m)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *"a_@.-+ (é٣",
    "1",
    "0255",
    "256",
    "1.2",
    ".3.4",
    "x@y.z",
    "4111 1111 ",
    "11111111",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_implementation(text):
    assert pattern_spans(text) == find_reference_matches(text)


def test_long_non_matching_input_is_scanned_in_linear_time():
    assert pattern_spans("1" * 400_000 + " @ + 1.1.1." + "9" * 5000) == []


def test_marginals_are_exact_on_tree_and_approximate_on_cyclic_graph():
    rng = np.random.default_rng(1)
    pairwise = rng.normal(0, 0.5, (2, 3, 3))
    crf = SkipChainCRF(
        rng.normal(size=(3, 4)), pairwise[0], pairwise[1] + pairwise[1].T
    )
    for chain, tolerance in (
        ([(0, 1), (1, 2)], 1e-3),
        ([(0, 1), (1, 2), (2, 3)], 0.02),
    ):
        exact = np.zeros((3, 4))
        for labels in itertools.product(range(3), repeat=4):
            score = (
                crf.emission[labels, range(4)].sum()
                + crf.agreement[labels[0], labels[3]]
            )
            score += sum(crf.transition[labels[a], labels[b]] for a, b in chain)
            exact[labels, range(4)] += np.exp(score)
        graph = Graph(np.arange(4)[None], np.array(chain).T, np.array([[0], [3]]))
        assert crf.marginals(graph) == pytest.approx(
            exact / exact.sum(0), abs=tolerance
        )


def letter(seed):
    """Return ``(text, person)``; the text names the person (titled once) and a town twice each."""
    rng = random.Random(seed)

    def generate_word():
        return "".join(rng.choices("abdeiklmnorstu", k=rng.randint(4, 7)))

    person = generate_word().title()
    town = generate_word().title()
    mentions = [
        f"Dr. {person}",
        person,
        f"in {town}",
        town,
        f"{generate_word()}@example.org",
    ]
    mentions += [f"password={rng.getrandbits(80):x}", f"page {rng.randrange(99)}"]
    rng.shuffle(mentions)
    return (
        " ".join(
            f"{mention} {generate_word()} {generate_word()} {generate_word()}"
            for mention in mentions
        ),
        person,
    )


@pytest.fixture(scope="module")
def tagger(spark):
    return PiiTagger.fit(
        documents(spark, [(n, letter(n)[0]) for n in range(1500)] + EDGE_CASE_ROWS[:-1])
    )


def compute_name_recall(tagger):
    texts, people = zip(*map(letter, range(5000, 5200)))
    tagged = tagger.tag(pa.array(texts)).field("spans").to_pylist()
    names = [
        [text[span["start"] : span["end"]] for span in spans if span["kind"] == "name"]
        for text, spans in zip(texts, tagged)
    ]
    return np.mean(
        [predicted == [person, person] for predicted, person in zip(names, people)]
    )


def test_skip_edges_propagate_label_to_mention_without_title(tagger):
    assert compute_name_recall(tagger) > 0.95
    linear_chain_crf = replace(
        tagger.crf, agreement=np.zeros_like(tagger.crf.agreement)
    )
    assert compute_name_recall(PiiTagger(linear_chain_crf)) < 0.3


def test_report_preserves_pattern_spans_and_finds_none_in_edge_case_rows(spark, tagger):
    text = "é😀 +1 4111 1111 1111 11 10.0.0.1@a.b or 4111-1111-1111-1111"
    rows = tagger.report(documents(spark, [(1, text), *EDGE_CASE_ROWS])).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    for row in rows:
        assert row.pattern_spans == (
            find_reference_matches(text) if row.doc_id == 1 else []
        )
        assert set(row.pattern_spans) <= set(row.spans)


def test_redaction(spark, tagger):
    text = "ask Dr. Okaro né at ok@example.org with password=9f8e7d6c5b4a3f2e1d0c as Okaro said"
    docs = documents(spark, [(1, text), (2, None), (3, "nothing here")])
    redacted_df = tagger.redact(docs)
    expected = "ask Dr. <NAME> né at <EMAIL> with password=<SECRET> as <NAME> said"
    assert set(collect_multiset(redacted_df, "text")) == {
        (expected,),
        (None,),
        ("nothing here",),
    }
    assert_columns_preserved(redacted_df, docs)


def extract_tagged_spans(tagger, text):
    [spans] = tagger.tag(pa.array([text])).field("spans").to_pylist()
    return [(span["kind"], text[span["start"] : span["end"]]) for span in spans]


# These credentials are synthetic test data.
@pytest.mark.parametrize(
    "text, secret",
    [
        ("use password: correcthorse here", "correcthorse"),
        ("use password = correcthorse here", "correcthorse"),
        ("use token='abcdefghij' here", "abcdefghij"),
        ("use api_key=9f8e7d6c/lowerpart or 9f8e7d6c/lowerpart", "9f8e7d6c/lowerpart"),
        ("é password=correcthorse and later correcthorse again", "correcthorse"),
    ],
)
def test_tags_every_occurrence_of_lowercase_secrets(tagger, text, secret):
    assert extract_tagged_spans(tagger, text) == [("secret", secret)] * text.count(
        secret
    )


def test_tags_lowercase_repeat_of_name(spark):
    def generate_example(seed):
        text, person = letter(seed)
        words = text.split()
        return " ".join([*words[:-1], person.lower(), words[-1]]), person

    tagger = PiiTagger.fit(
        documents(spark, [(n, generate_example(n)[0]) for n in range(1500)])
    )
    is_correct = [
        [word for kind, word in extract_tagged_spans(tagger, text) if kind == "name"]
        == [person, person, person.lower()]
        for text, person in map(generate_example, range(5000, 5200))
    ]
    assert np.mean(is_correct) > 0.95


def test_tags_lowercase_repeat_without_lowercase_names_in_training(tagger):
    spans = extract_tagged_spans(tagger, "ask Dr. Okaro about it as okaro said before")
    assert spans == [("name", "Okaro"), ("name", "okaro")]


def test_learns_labels_for_arbitrary_tokens_from_custom_annotator(spark):
    def annotate(text):
        return [
            Span("name", *match.span(1)) for match in re.finditer(r"signed (\w+)", text)
        ]

    rows = [(n, f"it was signed {letter(n)[1].lower()} last week") for n in range(300)]
    tagger = PiiTagger.fit(documents(spark, rows), annotate)
    assert extract_tagged_spans(tagger, "it was signed okaro last week") == [
        ("name", "okaro")
    ]


def test_untrained_tagger_returns_only_pattern_spans(spark):
    empty_df = documents(spark, [])
    tagger = PiiTagger.fit(empty_df)
    assert tagger.report(empty_df).collect() == []
    spans = tagger.tag(pa.array(["Dr. Okaro at 10.0.0.1", None, "plain"])).field(
        "spans"
    )
    assert spans.to_pylist() == [[{"kind": "ip", "start": 13, "end": 21}], [], []]
    assert tagger.tag(pa.array([None, ""], pa.string())).field("spans").to_pylist() == [
        [],
        [],
    ]
