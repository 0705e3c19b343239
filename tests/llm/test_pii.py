"""Tests for regex and semi-CRF PII detection, including checks against brute-force references."""

import random
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    make_document_rows,
    prose,
)
from tracksieve.llm import pii
from tracksieve.llm.pii_examples import generate_synthetic_examples
from tracksieve.llm.semi_crf import Lattice, SemiCrf

# All personal data in this file is synthetic.
CARD_NUMBER = "4539148803436467"


def digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_terms = (
        sum(divmod(digit * (1 + n % 2), 10))
        for n, digit in enumerate(digits(match)[::-1])
    )
    return 16 <= len(digits(match)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda ip: max(map(int, ip.split("."))) < 256,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda phone: 8 <= len(digits(phone)) <= 15,
    ),
)


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(n, f"{prose(rng, 40)} 10.0.0.{n} {prose(rng, 9)}") for n in range(50)]
    return pii.train_pii_model(documents(spark, [*rows, (None, None)]))


def test_pattern_spans_match_reference_regexes(spark, model):
    rng = random.Random(1)
    fragments = [*"a_@.+ -()", "b.c", "1.2", "255", "256", "007", "+49 30"]
    fragments += ["\n", "😀", "é", "٣", CARD_NUMBER, "1234567", "x@y.org", "1.2.3.4"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    rows = make_document_rows(
        [
            "a@b.c_d@e.f",
            *texts,
            *EDGE_CASE_TEXTS,
            "7" * 5_000,
            f"é {CARD_NUMBER}, " * 2_000,
        ]
    )
    actual = pii.find_personal_data(documents(spark, rows), model).collect()
    pattern_spans = (
        (row.doc_id, *(span[:3] for span in row.spans if span.by_pattern))
        for row in actual
    )
    assert to_multiset(pattern_spans) == to_multiset(
        (doc_id, *reference_spans(text)) for doc_id, text in rows
    )


def test_crf_detects_pii_missed_by_patterns(spark, model):
    cases = {
        "Please ask Dr. Ottilie Vance about it.": [("person", "Ottilie Vance")],
        "They moved to 42 Quince Orchard Lane last year.": [
            ("address", "42 Quince Orchard Lane")
        ],
        "Mail kim [at] nowhere [dot] org today": [
            ("email", "kim [at] nowhere [dot] org")
        ],
        "😀\nRing (202) 555-0143, id 000-12-3456.": [
            ("phone", "(202) 555-0143"),
            ("national_id", "000-12-3456"),
        ],
        f"+1 (202) 555-0143 {CARD_NUMBER}": [
            ("card", CARD_NUMBER),
            ("phone", "+1 (202) 555-0143"),
        ],
        "word " * 3_999 + "(202) 555-0143 on": [("phone", "(202) 555-0143")],
        f"Order {CARD_NUMBER[:-1]}8 of 2024-05-17 cost $12.50 at 999.1.2.3 with version 2.0.": [],
    }
    texts = list(cases)
    for row in pii.find_personal_data(
        documents(spark, enumerate(texts)), model
    ).collect():
        text = texts[row.doc_id]
        assert [
            (span.kind, text[span.start : span.end]) for span in row.spans
        ] == cases[text]
        assert not any(span.by_pattern for span in row.spans)


def test_held_out_f1_score(model):
    words = "quick brown foxes jump over lazy dogs daily".split()
    examples = generate_synthetic_examples(words, 3_500)[3_000:]
    expected = {
        (index, span) for index, (_, spans) in enumerate(examples) for span in spans
    }
    predicted = set(pii.predict_spans(model, [line for line, _ in examples]))
    assert 2 * len(predicted & expected) / (len(predicted) + len(expected)) > 0.97


def enumerate_segmentations(start, end, candidates, labels):
    """Yield every segmentation of the token range as a list of ``(first, last, label)`` tuples."""
    if start == end:
        yield []
        return
    options = [(start, start, 0)]
    options += [(a, b, label) for a, b in candidates if a == start for label in labels]
    for segment in options:
        yield from (
            [segment, *rest]
            for rest in enumerate_segmentations(segment[1] + 1, end, candidates, labels)
        )


@pytest.mark.parametrize("seed", range(5))
def test_crf_decoding_and_expectations_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    sequences = [(0, 5), (5, 6), (6, 10)]
    spans = [
        (a, b)
        for start, end in sequences
        for a in range(start, end)
        for b in range(a, end)
    ]
    candidates = [
        (first, last)
        for first, last in spans
        if last - first < 3 and rng.random() < 0.7
    ]
    first, last = np.array(candidates).T
    features = rng.integers(9, size=(len(last), 2))
    lattice = Lattice(np.array([5, 1, 4]), 3, last, last - first, features)
    crf = SemiCrf(rng.normal(size=(9, 2)), rng.normal(size=(3, 3)))
    emission_scores = dict(zip(candidates, crf.weights[features].sum(1)))

    def score_path(path):
        transition_score = sum(
            crf.transitions[prev[2], curr[2]] for prev, curr in zip(path, path[1:])
        )
        return transition_score + sum(
            emission_scores[a, b][label - 1] for a, b, label in path if label
        )

    best_segments = []
    marginals = np.zeros((len(candidates), 2))
    transition_counts = np.zeros((3, 3))
    for sequence in sequences:
        paths = list(enumerate_segmentations(*sequence, candidates, (1, 2)))
        best_segments += [
            segment for segment in max(paths, key=score_path) if segment[2]
        ]
        weights = np.exp(list(map(score_path, paths)))
        for path, probability in zip(paths, weights / weights.sum()):
            for a, b, label in filter(lambda segment: segment[2], path):
                marginals[candidates.index((a, b)), label - 1] += probability
            for prev, curr in zip(path, path[1:]):
                transition_counts[prev[2], curr[2]] += probability
    assert to_multiset(crf.decode(lattice).tolist()) == to_multiset(best_segments)
    for actual, expected in zip(
        crf.expectations(lattice), (marginals, transition_counts)
    ):
        assert actual == pytest.approx(expected, abs=1e-4)


def test_empty_table(spark):
    empty_df = documents(spark, [])
    model = pii.train_pii_model(empty_df, pii.PiiSettings(invented_lines=50))
    assert pii.find_personal_data(empty_df, model).collect() == []
