"""Tests for text quality statistics and for rule cascade ordering and short-circuiting."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    make_document_rows,
    prose,
    split_on_whitespace,
)
from tracksieve.llm import quality_rules, queries


def reference_statistics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_statistics_match_reference(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["a ", "b ", "é😀 ", "\n", "\n", " ", "#|", "\r", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(300)]
    rows = make_document_rows(
        [*(prose(rng, n) for n in (49, 50, 400_000)), *texts, *EDGE_CASE_TEXTS]
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.rule_verdicts(spark, str(tmp_path)).collect()
    assert to_multiset(row[:-1] for row in actual) == to_multiset(
        (doc_id, *reference_statistics(text)) for doc_id, text in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)
    assert {1, 2} <= {row.doc_id for row in actual if row.kept}


def test_each_rule_rejects_its_target_text_regardless_of_order():
    rng = random.Random(1)
    valid_text = prose(rng, 200)
    text_by_reason = {
        None: valid_text,
        "too_short": prose(rng, 49),
        "repeated_phrases": f"{valid_text} {valid_text}",
        "repeated_lines": valid_text + "\nagain" * 3,
        "many_symbols": valid_text.replace(" ", "### "),
        "odd_word_length": valid_text.replace(" ", "unendinglylong "),
        "few_letters": valid_text + "".join(f" {n}" for n in range(1_000, 1_100)),
        "shouting": valid_text.upper(),
    }
    for rules in (quality_rules.RULES, quality_rules.RULES[::-1]):
        reasons = quality_rules.first_rejection(
            rules, pa.array(text_by_reason.values())
        )
        assert reasons.to_pylist() == list(text_by_reason)


def test_cascade_short_circuits_after_first_rejection():
    calls = []

    def spy_rule(texts):
        calls.append(texts.to_pylist())
        return np.ones(len(texts), bool)

    long_text = "word " * 60
    quality_rules.first_rejection(
        [quality_rules.too_short, spy_rule, spy_rule], pa.array(["no", long_text])
    )
    assert calls == [[long_text]]


def test_rules_are_ordered_by_rejection_rate_per_cost(spark):
    def cheap_and_strict(texts):
        return pc.starts_with(texts, "a").to_numpy(zero_copy_only=False)

    def dear_and_stricter(texts):
        sum(range(3_000_000))
        return np.ones(len(texts), bool)

    def never_rejects(texts):
        return np.zeros(len(texts), bool)

    docs_df = documents(spark, enumerate(["a", "b", "c", None] * 10))
    rules = [never_rejects, dear_and_stricter, cheap_and_strict]
    estimates = quality_rules.profile_rules(docs_df, rules)
    assert [estimate.rejection_rate for estimate in estimates] == [0, 1, 0.25]
    assert quality_rules.order_rules_by_efficiency(estimates) == rules[::-1]
    reason_counts_df = (
        quality_rules.apply_rules(docs_df, rules).groupBy("rejected_by").count()
    )
    assert dict(reason_counts_df.collect()) == {
        "cheap_and_strict": 10,
        "dear_and_stricter": 30,
    }


def test_empty_table(spark):
    assert quality_rules.apply_rules(documents(spark, [])).collect() == []
