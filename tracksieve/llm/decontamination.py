"""Detect benchmark contamination with fuzzy matching that tolerates typos, case and punctuation.

The benchmark is indexed in bounded-size blocks. Each block is broadcast and matched map-side, so
document text is never shuffled and a frequently quoted item does not become a hot key. A larger
benchmark requires additional passes rather than more memory.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tracksieve.llm.batches import (
    Batches,
    rechunk_batches,
    map_batches,
    row_key,
    sanitize_text,
)
from tracksieve.llm.qgram_filter import MatchSettings, PassageIndex
from tracksieve.operators.groups import join_lookup
from tracksieve.sources.scratch import store

# Soft limit on block size: the last item may exceed it. The index uses 40 bytes per character.
BLOCK_CHARS = 2_000_000

_CHUNK_BYTES = 2**20
_QUOTE_SCHEMA = "row_key binary, item_id bigint, coverage double, edits bigint"


def _iter_benchmark_blocks(
    benchmark: DataFrame, settings: MatchSettings
) -> Iterator[list[Row]]:
    """Yield distinct benchmark items in blocks. Always yields at least one, possibly empty."""
    items_df = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    )
    block, char_count = [], 0
    for item in (
        items_df.filter(F.length("text") >= settings.min_chars)
        .distinct()
        .toLocalIterator()
    ):
        if char_count >= BLOCK_CHARS:
            yield block
            block, char_count = [], 0
        block.append(item)
        char_count += len(item.text)
    yield block


def _search_block(
    texts: DataFrame, items: list[Row], settings: MatchSettings
) -> DataFrame:
    item_ids = pa.array([item.item_id for item in items], pa.int64())
    index = PassageIndex([item.text for item in items], settings)
    broadcast_index = texts.sparkSession.sparkContext.broadcast((item_ids, index))

    def search_batches(batches: Batches) -> Batches:
        ids, passage_index = broadcast_index.value
        for chunk in rechunk_batches(batches, _CHUNK_BYTES):
            matches = passage_index.search(chunk["text"].to_pylist())
            text_indices, item_indices, match_counts, edits = matches.to_numpy(
                np.int64
            ).T
            yield pa.record_batch(
                {
                    "row_key": chunk["row_key"].take(text_indices),
                    "item_id": ids.take(item_indices),
                    "coverage": match_counts
                    / passage_index.passage_counts[item_indices],
                    "edits": edits,
                }
            )

    quotes_df = store(map_batches(texts, search_batches, _QUOTE_SCHEMA), "quotes")
    broadcast_index.unpersist()
    return quotes_df


def _find_quotes(
    documents: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return ``row_key`` and ``quotes`` for each row that matches a benchmark item."""
    texts_df = documents.select(
        row_key().alias("row_key"), sanitize_text().alias("text")
    )
    block_dfs = (
        _search_block(texts_df, items, settings)
        for items in _iter_benchmark_blocks(benchmark, settings)
    )
    quotes = F.sort_array(F.collect_set(F.struct("item_id", "coverage", "edits")))
    return (
        reduce(DataFrame.union, block_dfs)
        .groupBy("row_key")
        .agg(quotes.alias("quotes"))
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return ``doc_id`` and the matching benchmark items (``quotes``) for each input row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each quote contains the ``item_id``,
    the fraction of the item's passages that match (``coverage``), and the edit distance of the
    closest match (``edits``). Tied items are all listed, sorted by ID. Duplicate items count once,
    and null IDs are preserved. Null, empty and very short texts on either side never match, and an
    empty benchmark produces no matches. Duplicate rows get identical results.
    """
    keyed_df = documents.select(row_key().alias("row_key"), "doc_id")
    return keyed_df.join(
        _find_quotes(documents, benchmark, settings), "row_key", "left"
    ).select("doc_id", F.coalesce("quotes", F.array()).alias("quotes"))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all input columns."""
    contaminated_df = _find_quotes(documents, benchmark, settings).selectExpr(
        "row_key", "true AS quotes"
    )
    keyed_df = documents.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    return (
        join_lookup(keyed_df, contaminated_df, "row_key")
        .filter("quotes IS NULL")
        .select("row.*")
    )
