"""Shuffle hashed n-grams to their shards in packed blocks, at a few bytes per n-gram.

A corpus has one n-gram per word, so one Spark row per n-gram would shuffle many times the corpus
size. Instead, all n-grams that a chunk of documents sends to a shard are packed into one row. The
high 32 bits of a hash select the shard, and only the low 32 bits (the fingerprint) are sent. Each
shard's results, one amount per document, are packed the same way for the return shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, starmap
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksieve.llm.arrays import combine_hashes, run_sums, find_runs
from tracksieve.llm.batches import Batches, map_batches

SHARD_BLOCK_SCHEMA = "shard int, fingerprints binary, owners binary, counts binary"
SHARD_BLOCK_CHUNK_BYTES = 4 * 2**20

_MAX_RUN_LENGTH = 255
_NEIGHBORING_OWNERS = 64


def pack_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary array with one element per slice, split at ``starts``."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def unpack_binary(column: pa.Array, dtype: type) -> np.ndarray:
    """Unpack a column created by ``pack_binary`` into a flat array."""
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)


def _delta_encode(owners: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Delta-encode and pack the owner ids of each slice, since deltas compress very well."""
    deltas = np.diff(owners, prepend=0)
    deltas[starts] = owners[starts]
    return pack_binary(deltas, starts)


def _delta_decode(column: pa.Array) -> np.ndarray:
    lengths = pc.binary_length(column).to_numpy() // 8
    prefix_sums = np.append(0, np.cumsum(unpack_binary(column, np.int64)))
    return prefix_sums[1:] - np.repeat(
        prefix_sums[np.cumsum(lengths) - lengths], lengths
    )


def group_by_shard(
    hashes: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort order of hashes by shard, and each group's start offset and shard id."""
    shard_ids = ((hashes >> np.uint64(32)) % np.uint64(num_shards)).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    starts, _ = find_runs(shard_ids[order])
    return order, starts, shard_ids[order[starts]].astype(np.int32)


@dataclass(frozen=True)
class ShardBlocks:
    """Fingerprints with run-length encoded owners: one owner id and count per run."""

    fingerprints: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @staticmethod
    def write(
        hashes: np.ndarray, owners: np.ndarray, num_shards: int
    ) -> pa.RecordBatch:
        """Serialize the hashes as one ``SHARD_BLOCK_SCHEMA`` row per non-empty shard."""
        order, starts, shard_ids = group_by_shard(hashes, num_shards)
        owners = owners[order]
        is_run_start = np.zeros(len(owners), bool)
        is_run_start[starts] = is_run_start[find_runs(owners)[0]] = is_run_start[
            ::_MAX_RUN_LENGTH
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        first_runs = np.searchsorted(run_starts, starts)
        counts = np.diff(run_starts, append=len(owners)).astype(np.uint8)
        return pa.record_batch(
            {
                "shard": shard_ids,
                "fingerprints": pack_binary(hashes[order].astype(np.uint32), starts),
                "owners": _delta_encode(owners[run_starts], first_runs),
                "counts": pack_binary(counts, first_runs),
            }
        )

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> Self:
        """Deserialize a batch of ``SHARD_BLOCK_SCHEMA`` rows."""
        owners = _delta_decode(batch["owners"])
        fingerprints = unpack_binary(batch["fingerprints"], np.uint32)
        return cls(fingerprints, owners, unpack_binary(batch["counts"], np.uint8))


def _sum_by_owner(
    owners: np.ndarray, amounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(owners, kind="stable")
    starts, lengths = find_runs(owners[order])
    return owners[order[starts]], run_sums(amounts[order], lengths)


def aggregate_shard_results(
    shards_df: DataFrame,
    shard_fn: Callable[[Batches], Iterable[tuple[np.ndarray, np.ndarray]]],
) -> DataFrame:
    """Run ``shard_fn`` on each shard to get owners and amounts, then sum ``amount`` per ``owner``."""
    num_partitions = int(
        shards_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def pack_results(batches: Batches) -> Batches:
        for owners, amounts in starmap(_sum_by_owner, shard_fn(batches)):
            owner_buckets = (owners // _NEIGHBORING_OWNERS).view(np.uint64)
            order, starts, partition_ids = group_by_shard(
                combine_hashes(owner_buckets, 0), num_partitions
            )
            columns = [
                partition_ids,
                _delta_encode(owners[order], starts),
                pack_binary(amounts[order], starts),
            ]
            yield pa.record_batch(columns, names=["home", "owners", "amounts"])

    def unpack_and_sum(batches: Batches) -> Batches:
        for batch in batches:
            totals = _sum_by_owner(
                _delta_decode(batch["owners"]),
                unpack_binary(batch["amounts"], np.int64),
            )
            yield pa.record_batch(list(totals), names=["owner", "amount"])

    packed_df = map_batches(
        shards_df, pack_results, "home int, owners binary, amounts binary"
    )
    shuffled_df = packed_df.repartitionById(num_partitions, "home")
    partial_sums_df = map_batches(
        shuffled_df, unpack_and_sum, "owner bigint, amount bigint"
    )
    return partial_sums_df.groupBy("owner").agg(F.sum("amount").alias("amount"))


def iter_sorted_groups(
    batches: Batches, key_column: str, flag_column: str
) -> Iterator[tuple[int, bool, Batches]]:
    """Stream ``(key, flag, batches)`` groups from a partition that is sorted by key and flag."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in (key_column, flag_column)
            )
            starts = np.union1d(*(find_runs(column)[0] for column in columns)).tolist()
            yield from (
                batch[start:end]
                for start, end in zip(starts, [*starts[1:], len(batch)])
            )

    def get_group_key(batch_slice: pa.RecordBatch) -> tuple[int, bool]:
        return batch_slice[key_column][0].as_py(), batch_slice[flag_column][0].as_py()

    return (
        (*group_key, group)
        for group_key, group in groupby(split_batches(), get_group_key)
    )
