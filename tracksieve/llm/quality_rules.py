"""Heuristic quality filters, applied as a short-circuiting cascade ordered to minimize cost.

A text rejected by one rule skips the remaining rules. The expected cost is lowest when rules run in
descending order of rejection rate per unit cost, so both are first measured on a sample. The order
only affects the runtime and the reported rejection reason, never which texts are kept.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksieve.llm.batches import (
    Batches,
    rechunk_batches,
    map_batches,
    map_texts,
    sanitize_text,
)
from tracksieve.llm.words import Words

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SAMPLE_ROWS = 2_000


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Encode the keys as dense integer codes, with equal keys sharing a code."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_word_chars(words: Words) -> np.ndarray:
    return words.per_text(words.spread(pc.utf8_length(words.vocabulary)))


def _count_symbols(texts: pa.Array) -> np.ndarray:
    return pc.count_substring_regex(texts, "[#*$%&|<>]").to_numpy().astype(np.int64)


def _count_lines_and_duplicates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    has_word = ~lines.spread(pc.ascii_is_space(lines.vocabulary))
    is_duplicate = has_word.copy()
    is_duplicate[
        np.unique(lines.codes * lines.texts + lines.owners, return_index=True)[1]
    ] = False
    return lines.per_text(has_word), lines.per_text(is_duplicate)


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    codes = words.codes
    text_indices = words.owners
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    bigram_ids = _factorize(
        (codes[starts] * vocab_size + codes[starts + 1]) * words.texts
        + text_indices[starts]
    )
    trigram_ids = _factorize(bigram_ids * vocab_size + codes[starts + 2])
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_covered = np.zeros(len(codes), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return words.per_text(is_covered)


def text_statistics(spark: SparkSession) -> Column:
    """Return a struct column of the ``STATISTICS`` of ``text``, all 0 if it is null or empty."""

    def compute_statistics(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        counts = [
            words.per_text(),
            _count_word_chars(words),
            _count_symbols(texts),
            _count_lines_and_duplicates(texts)[1],
        ]
        return pa.StructArray.from_arrays(
            [*counts, _count_repeated_words(words)], STATISTICS
        )

    return map_texts(
        spark, compute_statistics, ", ".join(f"{name} bigint" for name in STATISTICS)
    )


# A rule returns a boolean mask of rejected texts. Its function name is reported as the reason.
Rule = Callable[[pa.Array], np.ndarray]


def too_short(texts: pa.Array) -> np.ndarray:
    """Reject texts with fewer than ``MIN_WORDS`` words."""
    return Words.of(texts).per_text() < MIN_WORDS


def repeated_phrases(texts: pa.Array) -> np.ndarray:
    """Reject texts where more than ``MAX_REPEATED_PERCENT`` of words are in repeated trigrams."""
    words = Words.of(texts)
    return 100 * _count_repeated_words(words) > MAX_REPEATED_PERCENT * words.per_text()


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Reject texts where more than 30% of lines duplicate an earlier line."""
    line_counts, duplicate_counts = _count_lines_and_duplicates(texts)
    return 100 * duplicate_counts > 30 * line_counts


def many_symbols(texts: pa.Array) -> np.ndarray:
    """Reject texts where more than 2% of characters are markup symbols, as in menus and tables."""
    return 100 * _count_symbols(texts) > 2 * pc.utf8_length(texts).to_numpy().astype(
        np.int64
    )


def odd_word_length(texts: pa.Array) -> np.ndarray:
    """Reject texts with a mean word length below 3 or above 12 characters."""
    words = Words.of(texts)
    word_counts = words.per_text()
    char_counts = _count_word_chars(words)
    return (char_counts < 3 * word_counts) | (char_counts > 12 * word_counts)


def few_letters(texts: pa.Array) -> np.ndarray:
    """Reject texts where fewer than 80% of words contain a letter."""
    words = Words.of(texts)
    has_letter = words.spread(pc.match_substring_regex(words.vocabulary, r"\pL"))
    return 100 * words.per_text(has_letter) < 80 * words.per_text()


def shouting(texts: pa.Array) -> np.ndarray:
    """Reject texts where more than half of the words are uppercase."""
    words = Words.of(texts)
    return (
        2 * words.per_text(words.spread(pc.utf8_is_upper(words.vocabulary)))
        > words.per_text()
    )


RULES = (
    too_short,
    repeated_phrases,
    repeated_lines,
    many_symbols,
    odd_word_length,
    few_letters,
    shouting,
)


@dataclass(frozen=True)
class Estimate:
    """A rule's rejection rate and CPU seconds per text, measured in isolation on a sample."""

    rule: Rule
    rejection_rate: float
    cost: float

    @property
    def rejection_per_cost(self) -> float:
        return self.rejection_rate / max(self.cost, 1e-12)


def profile_rules(
    documents: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[Estimate]:
    """Run and time every rule on about ``sample_rows`` documents sampled from all partitions."""

    def profile_batches(batches: Batches) -> Batches:
        # Warm up first so that Arrow's lazy initialization is not counted as a rule's cost.
        for rule in rules:
            rule(pa.array([""]))
        for chunk in rechunk_batches(batches):
            measurements = []
            for rule_idx, rule in enumerate(rules):
                start_time = time.thread_time()
                num_rejected = int(rule(chunk["text"]).sum())
                seconds = time.thread_time() - start_time
                measurements.append(
                    {
                        "place": rule_idx,
                        "texts": len(chunk),
                        "rejected": num_rejected,
                        "seconds": seconds,
                    }
                )
            if measurements:
                yield pa.RecordBatch.from_pylist(measurements)

    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    sampled_df = documents.sample(fraction, seed=0).select(
        sanitize_text().alias("text")
    )
    metrics_df = (
        map_batches(
            sampled_df,
            profile_batches,
            "place long, texts long, rejected long, seconds double",
        )
        .groupBy("place")
        .agg(F.expr("sum(rejected) / sum(texts)"), F.expr("sum(seconds) / sum(texts)"))
    )
    metrics_by_rule = {rule_idx: metrics for rule_idx, *metrics in metrics_df.collect()}
    return [
        Estimate(rule, *metrics_by_rule.get(rule_idx, (0.0, 0.0)))
        for rule_idx, rule in enumerate(rules)
    ]


def order_rules_by_efficiency(estimates: Sequence[Estimate]) -> list[Rule]:
    """Sort the rules by descending rejection rate per unit cost, breaking ties by lower cost."""
    sorted_estimates = sorted(
        estimates, key=lambda estimate: (-estimate.rejection_per_cost, estimate.cost)
    )
    return [estimate.rule for estimate in sorted_estimates]


def first_rejection(rules: Sequence[Rule], texts: pa.Array) -> pa.Array:
    """Return the name of the first rule to reject each text, or null. Later rules skip that text."""
    reasons = np.full(len(texts), None)
    remaining_indices = np.arange(len(texts))
    for rule in rules:
        if not len(remaining_indices):
            break
        is_rejected = rule(texts)
        reasons[remaining_indices[is_rejected]] = rule.__name__
        remaining_indices = remaining_indices[~is_rejected]
        texts = texts.filter(~is_rejected)
    return pa.array(reasons, pa.string())


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Return ``doc_id``, the ``carry`` columns, ``rejected_by`` and ``kept`` for each input row.

    A document is kept if no rule rejects it; a null or empty one is ``too_short``. If several
    rules would reject it, ``rejected_by`` names the first in the order profiled for this run.
    """
    ordered_rules = order_rules_by_efficiency(
        profile_rules(documents, rules, sample_rows)
    )
    reason = map_texts(
        documents.sparkSession, partial(first_rejection, ordered_rules), "string"
    )
    evaluated_df = documents.select("doc_id", *carry, reason.alias("rejected_by"))
    return evaluated_df.withColumn("kept", F.col("rejected_by").isNull())
