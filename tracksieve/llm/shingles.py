"""Compute word shingles and count how many each document shares with the rest of the corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from tracksieve.llm.arrays import combine_hashes, concat_ranges, run_sums
from tracksieve.llm.batches import (
    Batches,
    rechunk_batches,
    map_batches,
    map_texts,
    sanitize_text,
)
from tracksieve.llm.shards import (
    SHARD_BLOCK_CHUNK_BYTES,
    SHARD_BLOCK_SCHEMA,
    ShardBlocks,
    aggregate_shard_results,
)
from tracksieve.llm.words import Words

SHINGLES_PER_SHARD = 4_000_000


def _compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the set sizes."""
    words = Words.of(pc.ascii_lower(texts))
    word_counts = words.per_text()
    # Zero-pad each text so that one shorter than the shingle width still yields a single shingle.
    starts = np.cumsum(word_counts + width) - word_counts - width
    padded = np.zeros((word_counts + width).sum() + width, np.uint64)
    padded[concat_ranges(starts, word_counts)] = words.hashes()
    window_hashes = padded[:-width]
    for offset in range(1, width):
        window_hashes = combine_hashes(window_hashes, padded[offset : offset - width])
    window_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = window_hashes[concat_ranges(starts, window_counts)]
    hash_starts = np.cumsum(window_counts) - window_counts
    for start, count in zip(hash_starts.tolist(), window_counts.tolist(), strict=True):
        hashes[start : start + count].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[hash_starts[window_counts > 0]] = True
    return hashes[is_first], run_sums(is_first, window_counts)


def shingle_set(spark: SparkSession, width: int) -> Column:
    """Return the 64-bit hashes of the distinct ``width``-word shingles of ``text``."""

    def to_hash_lists(texts: pa.Array) -> pa.Array:
        hashes, sizes = _compute_shingle_sets(texts, width)
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(sizes)), hashes.view(np.int64)
        )

    return map_texts(spark, to_hash_lists, "array<bigint>")


def shingle_summary(spark: SparkSession, width: int) -> Column:
    """Return the shingle set's ``size`` and its ``min_hash``, which near duplicates tend to share."""

    def summarize(texts: pa.Array) -> pa.Array:
        hashes, sizes = _compute_shingle_sets(texts, width)
        min_hashes = np.append(hashes.view(np.int64), 0)[np.cumsum(sizes) - sizes] * (
            sizes > 0
        )
        return pa.StructArray.from_arrays([sizes, min_hashes], ["size", "min_hash"])

    return map_texts(spark, summarize, "size bigint, min_hash bigint")


def _argsort_and_flag_duplicates(
    fingerprints: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the fingerprints, and a mask of those equal to their predecessor."""
    sort_keys = fingerprints.astype(np.uint64) << np.uint64(32)
    sort_keys |= np.arange(len(sort_keys), dtype=np.uint64)
    sort_keys.sort()
    is_duplicate = np.zeros(len(sort_keys), bool)
    is_duplicate[1:] = (sort_keys[1:] ^ sort_keys[:-1]) < np.uint64(2**32)
    return sort_keys.astype(np.uint32), is_duplicate


def count_shared_shingles(
    documents: DataFrame, owner: Column, width: int, total_shingles: int
) -> DataFrame:
    """Return ``shared`` per ``owner``: an upper bound on its shingles that also occur in other rows.

    Fingerprint collisions and rows with the same owner can only increase a count.
    ``total_shingles`` is the number of shingles in the corpus. Each chunk sends a shingle to its
    shard at most twice, which is enough to mark it as shared, and distributes further occurrences
    by owner, so boilerplate does not create a hot shard.
    """
    num_shards = total_shingles // SHINGLES_PER_SHARD + 1

    def build_blocks(batches: Batches) -> Batches:
        for chunk in rechunk_batches(batches, SHARD_BLOCK_CHUNK_BYTES):
            hashes, sizes = _compute_shingle_sets(chunk["text"], width)
            owners = np.repeat(chunk["owner"].to_numpy(), sizes)
            order, _ = _argsort_and_flag_duplicates(hashes.astype(np.uint32))
            sorted_hashes = hashes[order]
            is_excess = np.zeros(len(hashes), bool)
            is_excess[order[2:]] = (sorted_hashes[2:] == sorted_hashes[1:-1]) & (
                sorted_hashes[2:] == sorted_hashes[:-2]
            )
            # Send excess occurrences to the owner's shard as fingerprint 0, which always counts as shared.
            hashes[is_excess] = combine_hashes(
                owners[is_excess].view(np.uint64), 0
            ) << np.uint64(32)
            yield ShardBlocks.write(hashes, owners, num_shards)

    def count_shared(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if shard_batches := list(batches):
            blocks = ShardBlocks.read(pa.concat_batches(shard_batches))
            order, is_duplicate = _argsort_and_flag_duplicates(blocks.fingerprints)
            is_shared = blocks.fingerprints == 0
            is_shared[order[is_duplicate | np.roll(is_duplicate, -1)]] = True
            shared_counts = run_sums(is_shared, blocks.counts)
            yield blocks.owners[shared_counts > 0], shared_counts[shared_counts > 0]

    texts_df = documents.select(owner.alias("owner"), sanitize_text().alias("text"))
    blocks_df = map_batches(texts_df, build_blocks, SHARD_BLOCK_SCHEMA).repartitionById(
        num_shards, "shard"
    )
    return aggregate_shard_results(blocks_df, count_shared).withColumnRenamed(
        "amount", "shared"
    )
