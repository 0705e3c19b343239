"""Tests that the q-gram filter finds every match that a full alignment finds."""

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
from tracksieve.llm import decontamination, qgram_filter
from tracksieve.llm.qgram_filter import MatchSettings, PassageIndex
from tracksieve.session import create_small_dataframe


def normalized(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance to any substring of ``text``, using the full DP matrix."""
    text_chars = np.array(list(text), str)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in passage:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text_chars != char))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def expected_quotes(texts, items, settings):
    for item_index, item_text in enumerate(map(normalized, items)):
        length = min(len(item_text), settings.passage_chars)
        starts = {
            *range(0, len(item_text) - length, settings.stride),
            len(item_text) - length,
        }
        for text_index, text in enumerate(map(normalized, texts)):
            distances = [
                min_substring_edit_distance(item_text[start : start + length], text)
                for start in starts
            ]
            matches = [
                distance
                for distance in distances
                if 100 * distance <= settings.edit_percent * length
            ]
            if matches and length >= settings.min_chars:
                yield text_index, item_index, len(matches), min(matches)


def add_typos(rng, text, num_typos):
    # The typos are synthetic test data.
    for _ in range(num_typos):
        index = rng.randrange(len(text))
        text = (
            text[:index] + rng.choice(["", "q", "q" + text[index]]) + text[index + 1 :]
        )
    return text


@pytest.mark.parametrize(
    ("settings", "hits_at_once"),
    [(MatchSettings(), 2**20), (MatchSettings(40, 7, 20, 20, 4), 50)],
)
def test_search_matches_full_alignment(monkeypatch, settings, hits_at_once):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(0)
    items = [prose(rng, num_words) for num_words in (3, 6, 7, 9, 12, 20, 30)] + [
        "ab " * 30
    ]
    texts = [
        f"{prose(rng, n % 4)} {add_typos(rng, item, len(item) * (n % 25) // 100)} "
        + prose(rng, n % 3)
        for n, item in enumerate(items * 20)
    ]
    texts += [items[4][:35], items[4][35:], "", items[6][20:130].upper(), "ab " * 300]
    expected = to_multiset(expected_quotes(texts, items, settings))
    assert (
        to_multiset(PassageIndex(items, settings).search(texts).to_numpy().tolist())
        == expected
    )
    assert 50 < len(expected) < len(texts)


@pytest.mark.parametrize("block_chars", [decontamination.BLOCK_CHARS, 1])
def test_finds_and_drops_contaminated_documents(spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    rng = random.Random(1)
    first_item = "Élan " + prose(rng, 30)
    second_item = prose(rng, 30)
    long_text = prose(rng, 300_000)
    items = [
        (1, first_item),
        (1, first_item),
        (2, first_item),
        (None, second_item),
        (4, None),
        (5, ""),
        (6, "one"),
    ]
    benchmark_df = create_small_dataframe(spark, items, "item_id bigint, text string")
    rows = make_document_rows(
        [
            first_item.upper().replace(" ", ",\n"),
            f"{long_text} {second_item}",
            long_text,
            *EDGE_CASE_TEXTS,
        ]
    )
    docs_df = documents(spark, rows)
    expected_by_doc_id = {0: [(1, 1.0, 0), (2, 1.0, 0)], 1: [(None, 1.0, 0)]}
    actual = decontamination.find_contamination(docs_df, benchmark_df).collect()
    assert to_multiset(
        (row.doc_id, *map(tuple, row.quotes)) for row in actual
    ) == to_multiset(
        (doc_id, *expected_by_doc_id.get(doc_id or 0, [])) for doc_id, _ in rows
    )
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert to_multiset(clean_df.collect()) == to_multiset(
        docs_df.filter("doc_id > 1").collect()
    )


def test_empty_tables(spark):
    empty_benchmark_df = create_small_dataframe(
        spark, [], "item_id bigint, text string"
    )
    assert (
        decontamination.find_contamination(
            documents(spark, []), empty_benchmark_df
        ).collect()
        == []
    )
    docs_df = documents(spark, [(1, "a text that is long enough to have been a quote")])
    assert decontamination.find_contamination(
        docs_df, empty_benchmark_df
    ).collect() == [(1, [])]


def test_rejects_edit_percent_too_high_to_guarantee_recall():
    with pytest.raises(ValueError, match="8-gram"):
        MatchSettings(edit_percent=15)
