"""Score documents with a sharded language model and filter them by perplexity per language.

The model can be arbitrarily large, so each document's n-grams are shuffled to the model shards,
which return a sum of weights per document. N-grams that are frequent in a corpus sample are looked
up once in advance and broadcast, which halves the shuffle volume and eliminates hot keys. The
sample only determines how an n-gram is looked up, never its weight.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksieve.functions.sql_text import double
from tracksieve.llm.arrays import run_sums
from tracksieve.llm.batches import Batches, rechunk_batches, map_batches, sanitize_text
from tracksieve.llm.kneser_ney import (
    WEIGHT_UNIT,
    LanguageModel,
    iter_ngram_hashes,
    find_count_threshold,
    word_windows,
)
from tracksieve.llm.shards import (
    SHARD_BLOCK_SCHEMA,
    ShardBlocks,
    iter_sorted_groups,
    aggregate_shard_results,
    unpack_binary,
)
from tracksieve.operators.groups import join_lookup
from tracksieve.sources.scratch import ScratchSpace, store

DEFAULT_KEEP_QUANTILE = 0.9
SAMPLE_ROWS = 30_000
MAX_BROADCAST_NGRAMS = 2**21

# A shard that would receive more n-grams than this is replicated across several tasks.
NGRAMS_PER_TASK = 50_000_000

# Histogram bins per unit of log perplexity. Thresholds are rounded up to a bin boundary.
_HISTOGRAM_BINS_PER_NAT = 1_000


def _sum_ngram_weights(
    requests_df: DataFrame, model: LanguageModel, num_replicas: int = 1
) -> DataFrame:
    """Sum the model weights of the requested n-grams per ``owner``, returned as ``units``.

    Each task loads its model shard first, then streams the lookup requests against it.
    """

    def lookup_weights(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ngram_index = pd.Index([], np.uint32)
        weights = np.zeros(1, np.int64)
        for _, is_request, group in iter_sorted_groups(batches, "shard", "is_parcel"):
            if not is_request:
                shard = pa.concat_batches(list(group))
                codes, unique_fingerprints = pd.factorize(
                    unpack_binary(shard["fingerprints"], np.uint32)
                )
                sums = np.bincount(codes, unpack_binary(shard["weights"], np.int16))
                ngram_index = pd.Index(unique_fingerprints)
                weights = np.append(sums, 0).astype(np.int64)
                continue
            for request in map(
                ShardBlocks.read, rechunk_batches(group, column="fingerprints")
            ):
                units = run_sums(
                    weights[ngram_index.get_indexer(request.fingerprints)],
                    request.counts,
                )
                yield request.owners, units

    replicated_df = model.table.selectExpr(
        "*", f"explode(sequence(0, {num_replicas - 1})) AS copy"
    )
    salted_df = requests_df.withColumn(
        "copy", F.pmod(F.hash("owners"), F.lit(num_replicas))
    )
    partitioned_df = (
        replicated_df.unionByName(salted_df, allowMissingColumns=True)
        .withColumn("is_parcel", F.col("weights").isNull())
        .repartitionById(
            model.shards * num_replicas, F.expr(f"shard * {num_replicas} + copy")
        )
        .sortWithinPartitions("is_parcel")
    )
    return aggregate_shard_results(partitioned_df, lookup_weights).withColumnRenamed(
        "amount", "units"
    )


def _find_frequent_ngrams(
    texts_df: DataFrame, model: LanguageModel
) -> tuple[pa.Table, float]:
    """Return a table of frequent n-grams and the estimated total n-gram count of the corpus.

    The table holds each n-gram's hash (as ``owner``) and its weight in ``units``.
    """
    order, num_shards = model.order, model.shards

    def count_ngrams(batches: Batches) -> Batches:
        for chunk in rechunk_batches(batches):
            for hashes in iter_ngram_hashes(
                word_windows(chunk["text"], order, lead=1)[0]
            ):
                unique_hashes, counts = np.unique(
                    hashes.view(np.int64), return_counts=True
                )
                yield pa.record_batch({"hash": unique_hashes, "count": counts})

    def build_requests(batches: Batches) -> Batches:
        for batch in batches:
            hashes = batch["hash"].to_numpy()
            yield ShardBlocks.write(hashes.view(np.uint64), hashes, num_shards)

    fraction = min(1.0, SAMPLE_ROWS / max(texts_df.count(), 1))
    sampled_df = map_batches(
        texts_df.sample(fraction, seed=0), count_ngrams, "hash bigint, count bigint"
    )
    with ScratchSpace(texts_df.sparkSession) as scratch:
        counts_df = scratch.store(
            sampled_df.groupBy("hash").agg(F.sum("count").alias("count"))
        )
        min_count = max(
            2, find_count_threshold(counts_df, "count", MAX_BROADCAST_NGRAMS)
        )
        requests_df = map_batches(
            counts_df.where(F.col("count") >= min_count),
            build_requests,
            SHARD_BLOCK_SCHEMA,
        )
        frequent_ngrams = scratch.store(
            _sum_ngram_weights(requests_df, model)
        ).toArrow()
        return (
            frequent_ngrams,
            (counts_df.agg(F.sum("count")).first()[0] or 0) / fraction,
        )


def score_perplexity(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_words`` and ``perplexity`` for each input row.

    Perplexity is normalized by the number of words plus the end-of-text token, and is null for a
    null or empty text. Rows that share a ``doc_id`` are scored as one document, so duplicate rows
    do not change the perplexity. Rows with a null id are each scored on their own text.
    """
    order, num_shards = model.order, model.shards
    owner_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(sanitize_text()))
    texts_df = documents.select(
        F.col("doc_id").cast("long"),
        F.col("lang").cast("string"),
        owner_key.alias("owner"),
        sanitize_text().alias("text"),
    )
    frequent_ngrams, total_ngrams = _find_frequent_ngrams(
        texts_df.select("text"), model
    )
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(
        (
            pd.Index(frequent_ngrams["owner"].to_numpy().view(np.uint64)),
            np.append(frequent_ngrams["units"].to_numpy(), 0).astype(np.int32),
        )
    )

    def score_frequent_ngrams(batches: Batches) -> Batches:
        ngram_index, weights = broadcast_weights.value
        for chunk in rechunk_batches(batches):
            windows, word_counts = word_windows(chunk["text"], order, lead=1)
            units = sum(
                weights[ngram_index.get_indexer(hashes)]
                for hashes in iter_ngram_hashes(windows)
            )
            rows = chunk.drop_columns("text").append_column(
                "n_words", pa.array(word_counts)
            )
            yield rows.append_column(
                "settled", pa.array(run_sums(units, word_counts + 2))
            )

    def build_rare_requests(batches: Batches) -> Batches:
        ngram_index, _ = broadcast_weights.value
        for chunk in rechunk_batches(batches):
            windows, word_counts = word_windows(chunk["text"], order, lead=1)
            hashes = np.column_stack(list(iter_ngram_hashes(windows))).ravel()
            owners = np.repeat(chunk["owner"].to_numpy(), (word_counts + 2) * order)
            is_rare = ngram_index.get_indexer(hashes) < 0
            yield ShardBlocks.write(hashes[is_rare], owners[is_rare], num_shards)

    row_schema = (
        "doc_id bigint, lang string, owner bigint, n_words bigint, settled bigint"
    )
    requests_df = map_batches(
        texts_df.select("owner", "text"), build_rare_requests, SHARD_BLOCK_SCHEMA
    )
    rare_weights_df = _sum_ngram_weights(
        requests_df, model, math.floor(total_ngrams / num_shards / NGRAMS_PER_TASK) + 1
    )
    perplexity_expr = f"""
        exp(-({double(model.unknown_log_probability)})
            - (settled + coalesce(units, 0)) * {double(WEIGHT_UNIT)} / predictions)"""
    with ScratchSpace(documents.sparkSession) as scratch:
        partial_scores_df = scratch.store(
            map_batches(texts_df, score_frequent_ngrams, row_schema)
        )
        perplexity_df = (
            partial_scores_df.groupBy("owner")
            .agg(
                F.sum("settled").alias("settled"),
                F.expr("sum(n_words + 1) AS predictions"),
            )
            .join(rare_weights_df, "owner", "left")
            .selectExpr("owner", f"{perplexity_expr} AS perplexity")
        )
        scored_df = partial_scores_df.join(
            scratch.store(perplexity_df), "owner"
        ).selectExpr(
            "doc_id",
            "lang",
            "n_words",
            "if(n_words > 0, perplexity, NULL) AS perplexity",
        )
        return store(scored_df, "perplexity")


def flag_low_perplexity(
    scored_df: DataFrame, quantile: float = DEFAULT_KEEP_QUANTILE
) -> DataFrame:
    """Add ``threshold``, the given perplexity ``quantile`` per language, and a ``kept`` flag.

    The quantile is computed from a histogram of all documents, so it is rounded up by at most 0.1%
    and tied documents are kept or dropped together. A null language forms its own group. Documents
    with a null perplexity are not kept and are excluded from the quantile.
    """
    binned_df = scored_df.withColumns(
        {
            "language": F.struct("lang"),
            "step": F.ceil(F.log("perplexity") * _HISTOGRAM_BINS_PER_NAT),
        }
    )
    # The aggregation buffer holds just one count per histogram bin.
    quantile_expr = (
        f"percentile_disc({double(quantile)}) WITHIN GROUP (ORDER BY step) AS last_step"
    )
    thresholds_df = binned_df.groupBy("language").agg(
        F.expr(quantile_expr), F.count("*").alias("documents")
    )
    return join_lookup(
        binned_df, thresholds_df, "language", F.xxhash64("doc_id"), "documents"
    ).selectExpr(
        *scored_df.columns,
        f"exp(last_step / {_HISTOGRAM_BINS_PER_NAT}) AS threshold",
        "coalesce(step <= last_step, false) AS kept",
    )
