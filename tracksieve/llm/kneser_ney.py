"""Train an interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

For an n-gram with context h and word w, where h' is the context without its first word:

    p(w | h) = (count(h w) - discount) / count(h) + backoff(h) * p(w | h')

Lower orders use continuation counts: the number of distinct words that precede the n-gram. Each
order has three discounts, for counts of 1, 2, and 3 or more. The lowest order backs off to a
uniform distribution over the vocabulary plus one unknown word.

The model is stored as additive weights: each observed context stores its log backoff, and each
observed n-gram its log gain over the backoff estimate. A text's log probability is then a sum over
its n-grams, so each shard can compute its partial sum independently.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksieve.llm.arrays import combine_hashes, concat_ranges
from tracksieve.llm.batches import Batches, rechunk_batches, map_batches, sanitize_text
from tracksieve.llm.shards import group_by_shard, pack_binary
from tracksieve.llm.words import Words
from tracksieve.sources.scratch import ScratchSpace, store

ORDER = 2
ENTRIES_PER_SHARD = 1_000_000
MAX_BROADCAST_KEYS = 2**18

# Quantization step in nats. Weights are integer multiples of it, so sums are order-independent.
WEIGHT_UNIT = 1 / 512

_TEXT_START, _TEXT_END = 0, 1
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_PACK_BATCH_SIZE = 500_000


@dataclass(frozen=True)
class LanguageModel:
    """A table of packed ``fingerprints`` and ``weights`` by ``shard``, plus model metadata."""

    table: DataFrame
    order: int
    shards: int
    unknown_log_probability: float


def word_windows(
    texts: pa.Array, order: int, lead: int = 0
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return token arrays lagged by 0 to ``order - 1`` positions, and each text's word count.

    Tokens are 32-bit hashes of the lowercased, whitespace-delimited words. Each text contributes
    ``lead`` positions of start-token padding, followed by its words and an end token.
    """
    tokens = Words.of(pc.utf8_lower(texts))
    word_counts = tokens.per_text()
    start_offsets = np.cumsum(word_counts + order + 1) - word_counts - 1
    padded = np.full((word_counts + order + 1).sum(), _TEXT_START, np.int32)
    padded[concat_ranges(start_offsets, word_counts)] = tokens.hashes().astype(np.int32)
    padded[start_offsets + word_counts] = _TEXT_END
    positions = concat_ranges(start_offsets - lead, word_counts + 1 + lead)
    return [padded[positions - lag] for lag in range(order)], word_counts


def iter_ngram_hashes(windows: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield the 64-bit hashes of each window's trailing unigram, bigram, and so on."""
    hashes = np.zeros(len(windows[0]), np.uint64)
    for word_hashes in windows:
        hashes = combine_hashes(hashes, word_hashes.view(np.uint32))
        yield hashes


def find_count_threshold(df: DataFrame, count_col: str, max_rows: int) -> int:
    """Return the smallest power of two that at most ``max_rows`` rows reach in ``count_col``."""
    histogram = df.groupBy(F.length(F.bin(count_col))).count().collect()
    cumulative_rows = 0
    for bit_length, row_count in sorted(histogram, reverse=True):
        cumulative_rows += row_count
        if cumulative_rows > max_rows:
            return 2**bit_length
    return 1


def _skew_join(df: DataFrame, lookup_df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Join skewed data to a lookup table whose ``uses`` column holds each key's row count.

    Up to ``MAX_BROADCAST_KEYS`` of the most frequent keys are broadcast. Word frequencies are
    Zipfian, so this covers most rows and leaves no hot keys in the shuffle join for the rest.
    """
    is_hot = F.col("uses") >= find_count_threshold(
        lookup_df, "uses", MAX_BROADCAST_KEYS
    )
    hot_lookup_df = F.broadcast(lookup_df.filter(is_hot))
    cold_joined_df = df.join(hot_lookup_df, join_keys, "left_anti").join(
        lookup_df.filter(~is_hot), join_keys
    )
    return df.join(hot_lookup_df, join_keys).unionByName(cold_joined_df).drop("uses")


def estimate_discounts(count_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the three discounts from the numbers of n-grams with counts of 1, 2, 3 and 4.

    Falls back to 0.5, 1 and 1.5 if a small corpus makes any estimate undefined or non-positive.
    """
    if not all(count_of_counts):
        return _FALLBACK_DISCOUNTS
    base_discount = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    estimates = tuple(
        count
        - (count + 1)
        * base_discount
        * count_of_counts[count]
        / count_of_counts[count - 1]
        for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _with_discounts(counts_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the counts with a ``discount`` column added, and the number of n-grams."""
    count_exprs = (F.count_if(F.col("count") == count) for count in (1, 2, 3, 4))
    num_ngrams, *count_of_counts = counts_df.agg(F.count("*"), *count_exprs).first()
    d1, d2, d3_plus = estimate_discounts(count_of_counts)
    discount = (
        F.when(F.col("count") == 1, d1).when(F.col("count") == 2, d2).otherwise(d3_plus)
    )
    return counts_df.withColumn("discount", discount), num_ngrams


def _count_ngrams(corpus: DataFrame, word_cols: list[str]) -> DataFrame:
    def extract_ngrams(batches: Batches) -> Batches:
        for chunk in rechunk_batches(batches):
            yield pa.record_batch(
                word_windows(chunk["text"], len(word_cols))[0], names=word_cols
            )

    schema = ", ".join(f"{col_name} int" for col_name in word_cols)
    ngrams_df = map_batches(
        corpus.select(sanitize_text().alias("text")), extract_ngrams, schema
    )
    # Sorting makes the stored counts compress much better.
    return ngrams_df.groupBy(*word_cols).count().sortWithinPartitions(*word_cols)


def _pack_ngrams(
    entries_df: DataFrame, word_cols: list[str], weight: Column, num_shards: int
) -> DataFrame:
    """Pack the n-grams in ``word_cols`` and their quantized weights into model table rows."""

    def pack_buffer(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        # Sort by weight, since runs of equal values compress very well.
        sorted_batch = pa.concat_batches(batches).sort_by("units")
        *windows, quantized_weights = (
            column.to_numpy() for column in sorted_batch.columns
        )
        *_, hashes = iter_ngram_hashes(windows)
        sort_order, offsets, shard_ids = group_by_shard(hashes, num_shards)
        fingerprints = pack_binary(hashes[sort_order].astype(np.uint32), offsets)
        weights = pack_binary(quantized_weights[sort_order], offsets)
        return pa.record_batch(
            {"shard": shard_ids, "fingerprints": fingerprints, "weights": weights}
        )

    def pack_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _PACK_BATCH_SIZE:
                yield pack_buffer(buffer)
                buffer = []
        if buffer:
            yield pack_buffer(buffer)

    quantized_df = entries_df.select(
        *word_cols, F.rint(weight / WEIGHT_UNIT).cast("short").alias("units")
    )
    return map_batches(
        quantized_df, pack_partition, "shard int, fingerprints binary, weights binary"
    )


def train_language_model(corpus: DataFrame, order: int = ORDER) -> LanguageModel:
    """Train a model on every n-gram in the ``text`` column of a trusted corpus, without pruning.

    A null or empty text contributes only its end token, and duplicate rows are each counted. An
    empty corpus produces an empty model that assigns every text a perplexity of 1.
    """
    if order < 1:
        raise ValueError("the order must be 1 or more")
    # The predicted word comes first, so dropping the last column backs off by one order.
    word_cols = [f"back_{lag}" for lag in range(order)]
    with ScratchSpace(corpus.sparkSession) as scratch:
        counts_by_order = {order: scratch.store(_count_ngrams(corpus, word_cols))}
        for n in range(order - 1, 0, -1):
            counts_by_order[n] = scratch.store(
                counts_by_order[n + 1].groupBy(*word_cols[:n]).count()
            )

        ngrams_df, num_ngrams = _with_discounts(counts_by_order[1])
        total_count, discount_mass = (
            ngrams_df.agg(F.sum("count"), F.sum("discount")).first()
            if num_ngrams
            else (1, 1.0)
        )
        unknown_log_prob = math.log(discount_mass / total_count / (num_ngrams + 1))
        ngrams_df = ngrams_df.withColumns(
            {
                "total": F.lit(total_count),
                "freed": F.lit(discount_mass),
                "lower": F.lit(1 / (num_ngrams + 1)),
            }
        )
        log_gain = F.expr("log1p((count - discount) / (freed * lower))")
        model_parts, num_entries = [(ngrams_df, word_cols[:1], log_gain)], num_ngrams
        for n in range(2, order + 1):
            suffix_cols, context_cols = word_cols[: n - 1], word_cols[1:n]
            lower_order_df = scratch.store(
                ngrams_df.selectExpr(
                    *suffix_cols,
                    "(count - discount + freed * lower) / total AS lower",
                    "count AS uses",
                )
            )
            ngrams_df, num_ngrams = _with_discounts(counts_by_order[n])
            contexts_df = scratch.store(
                ngrams_df.groupBy(*context_cols).agg(
                    F.sum("count").alias("total"),
                    F.sum("discount").alias("freed"),
                    F.count("*").alias("uses"),
                )
            )
            ngrams_df = _skew_join(
                _skew_join(ngrams_df, contexts_df, context_cols),
                lower_order_df,
                suffix_cols,
            )
            log_backoff = F.expr("ln(freed / total)")
            model_parts += [
                (contexts_df, context_cols, log_backoff),
                (ngrams_df, word_cols[:n], log_gain),
            ]
            num_entries += num_ngrams

        num_shards = num_entries // ENTRIES_PER_SHARD + 1
        model_df = reduce(
            DataFrame.union, (_pack_ngrams(*part, num_shards) for part in model_parts)
        )
        return LanguageModel(
            store(model_df, "language-model"), order, num_shards, unknown_log_prob
        )
