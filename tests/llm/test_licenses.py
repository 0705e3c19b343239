"""Tests that license notices are found at any position and verified by exact containment."""

import random
import re
import textwrap

import pytest

from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    replace_random_words,
    make_document_rows,
    prose,
)
from tracksieve.llm import licenses
from tracksieve.llm.license_texts import TEMPLATES


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def test_detects_every_template_without_false_positives(spark):
    rng = random.Random(0)
    cases = [
        (name, f"{prose(rng, words_before)}\n{notice} {prose(rng, words_after)}")
        for name, template in TEMPLATES
        for notice in (
            template,
            textwrap.fill(template.upper(), 40, subsequent_indent=" * "),
        )
        for words_before, words_after in (
            (0, 0),
            (rng.randrange(40), 0),
            (rng.randrange(300), 50),
        )
    ]
    cases += [("All-Rights-Reserved", f"{prose(rng, 50_000)} All rights reserved.")]
    cases += [
        (None, text)
        for text in (*EDGE_CASE_TEXTS, prose(rng, 500), "the license of the rights")
    ]
    rows = make_document_rows(text for _, text in cases)
    result_df = licenses.find_licenses(documents(spark, rows))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result_df)
    )
    actual = result_df.collect()
    assert to_multiset(
        (row.doc_id, *{match.license for match in row.matches}) for row in actual
    ) == to_multiset(
        (doc_id, *filter(None, [cases[doc_id or 0][0]])) for doc_id, _ in rows
    )


def test_reports_exact_containment_for_edited_notices(spark):
    rng = random.Random(1)
    template = prose(rng, 80)
    texts = [
        f"{prose(rng, n)} {replace_random_words(rng, template, n % 8)} {prose(rng, 20)}"
        for n in range(120)
    ]
    expected_scores = [
        len(shingles(text) & shingles(template)) / len(shingles(template))
        for text in texts
    ]
    actual = licenses.find_licenses(
        documents(spark, enumerate(texts)), [("Own", template)]
    ).collect()
    containments = {
        row.doc_id: row.matches[0].containment for row in actual if row.matches
    }
    assert containments == {
        n: score for n, score in enumerate(expected_scores) if score >= 0.85
    }
    assert 30 < len(containments) < 100


def test_matches_are_sorted_by_position_and_keep_first_occurrence(spark):
    text = (
        "Released under the MIT License. All rights reserved. "
        + "All rights reserved. " * 500
    )
    [row] = licenses.find_licenses(documents(spark, [(1, text)])).collect()
    assert row.matches == [(1, 5, "MIT", 1.0), (5, 8, "All-Rights-Reserved", 1.0)]


@pytest.mark.parametrize("length", [1, 2, 3, 7, 20, 300])
def test_lsh_banding_meets_recall_target_in_worst_case(length):
    settings = licenses.ScanSettings()
    similarity = settings.least_similarity(length)
    banding = settings.banding(similarity)
    assert banding.collision_probability(similarity) >= 0.999
    assert banding.rows == (1 if length < 3 else 2)


def test_empty_table_and_too_short_template(spark):
    assert licenses.find_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="3 words"):
        licenses.find_licenses(documents(spark, []), [("MIT", "MIT License")])
