"""Tests that the string kernel matches its definition and the model detects obfuscated insults."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    make_document_rows,
    prose,
)
from tracksieve.llm import string_kernel, toxicity
from tracksieve.session import create_small_dataframe

# The insults, their obfuscations and the surrounding texts are synthetic test data.
INSULTS = ["nincompoop", "blockhead", "dimwit", "numbskull", "buffoon"]
SETTINGS = toxicity.ToxicitySettings(landmarks=96)


def make_sentence(rng, word=""):
    return (
        f"{prose(rng, rng.randrange(2, 12))} {word} {prose(rng, rng.randrange(2, 12))}"
    )


def make_labelled_df(spark, rows):
    return create_small_dataframe(spark, rows, "text string, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(make_sentence(rng, insult), 1) for insult in INSULTS * 30]
    rows += [(make_sentence(rng), 0) for _ in range(500)] + [
        (None, 0),
        ("", 1),
        ("dimwit", None),
    ]
    return toxicity.train_toxicity(make_labelled_df(spark, rows + rows[:9]), SETTINGS)


def reference_kernel(left, right):
    def extract_features(word):
        padded, weights = f"^{word}$", Counter()
        for indices in combinations(
            range(len(padded)), string_kernel.SUBSEQUENCE_LENGTH
        ):
            gaps = indices[-1] - indices[0] + 1 - len(indices)
            weights["".join(padded[index] for index in indices)] += (
                string_kernel.DECAY**gaps
            )
        norm = math.hypot(*weights.values())
        return {key: weight / norm for key, weight in weights.items()}

    right_features = extract_features(right)
    return sum(
        weight * right_features.get(key, 0)
        for key, weight in extract_features(left).items()
    )


def test_kernel_and_margins_match_reference():
    landmark_words = ["cat", "banana", "äöü日本"]
    words = ["cart", "cat", "ananas", "", "a", "äü日", "xyz"]
    expected = np.array(
        [
            [reference_kernel(word, landmark) for landmark in landmark_words]
            for word in words
        ]
    )
    landmarks = string_kernel.Landmarks(landmark_words)
    coefficients = np.array([2.0, -1.0, 0.5])
    assert landmarks.kernel(words) == pytest.approx(expected, abs=1e-6)
    margins = landmarks.machine(coefficients, 3).margins(words)
    assert margins == pytest.approx(expected @ coefficients + 3)


@pytest.mark.parametrize(
    "disguise",
    [
        str.upper,
        ".".join,
        " ".join,
        lambda word: word[:3] + "x" + word[3:],
        lambda word: word[:4] + word[3:],
        lambda word: word[:4] + "*" + word[5:],
    ],
)
def test_detects_obfuscated_insults(model, disguise):
    rng = random.Random(1)
    texts = [make_sentence(rng, disguise(insult)) for insult in INSULTS * 10]
    assert np.mean(model.score(pa.array(texts)) >= toxicity.THRESHOLD) >= 0.9


def test_low_false_positive_rate_on_held_out_sentences(model):
    rng = random.Random(2)
    assert (
        np.mean(model.score(pa.array([make_sentence(rng) for _ in range(500)])) >= 0.3)
        <= 0.01
    )


def test_robust_to_spurious_correlations_in_long_documents(spark):
    rng = random.Random(3)
    labels = [1, 0] * 400
    texts = [f"{prose(rng, 400)} {rng.choice(INSULTS) * toxic}" for toxic in labels]
    model = toxicity.train_toxicity(
        make_labelled_df(spark, zip(texts[200:], labels[200:])), SETTINGS
    )
    assert np.mean((model.score(pa.array(texts[:200])) >= 0.3) == labels[:200]) > 0.98


def test_scores_and_drops_toxic_documents(spark, model):
    rows = make_document_rows(
        ["you dimwit", "ba de. " * 50_000 + "blockhead", *EDGE_CASE_TEXTS]
    )
    docs_df = documents(spark, rows)
    scored_rows = toxicity.score_toxicity(docs_df, model).collect()
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert to_multiset(
        (row.doc_id, row.predicted) for row in scored_rows
    ) == to_multiset((doc_id, int(doc_id in (0, 1, None))) for doc_id, _ in rows)
    clean_df = toxicity.drop_toxic(docs_df, model)
    assert to_multiset(clean_df.collect()) == to_multiset(
        docs_df.filter("doc_id > 1").collect()
    )
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("rows", [[], [("all is well", 0)], [(None, 0), ("", 0)]])
def test_predicts_non_toxic_when_trained_without_positive_labels(spark, rows):
    model = toxicity.train_toxicity(make_labelled_df(spark, rows), SETTINGS)
    scores = model.score(pa.array(["dimwit", ""]))
    assert scores[0] == scores[1] < toxicity.THRESHOLD


def test_conflicting_labels_resolve_to_toxic(spark):
    labels_df = create_small_dataframe(
        spark, [(1, 0), (1, 1), (2, None), (None, 1)], "doc_id bigint, toxic int"
    )
    docs_df = documents(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")])
    assert toxicity.with_labels(docs_df, labels_df).collect() == [("a", 1)]
