"""Helpers for applying Arrow and NumPy functions to text columns in size-bounded chunks."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 2 * 2**20


def sanitize_text(col_name: str = "text") -> Column:
    """Coerce a text column to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def row_key() -> Column:
    """Return a 128-bit hash of ``doc_id`` and text, used as the join key for results.

    Neither column is suitable on its own: IDs may be null or duplicated, and the same text may
    occur in a very large number of rows.
    """
    id_prefix = F.concat(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":")
    )
    return F.unhex(
        F.substring(F.sha2(F.concat(id_prefix, sanitize_text()), 256), 1, 32)
    )


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return one or more row slices of about ``chunk_bytes`` each, never splitting a text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def rechunk_batches(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES, column: str = "text"
) -> Batches:
    """Split record batches so that each holds about ``chunk_bytes`` of data in ``column``."""
    for batch in batches:
        yield from (batch[rows] for rows in chunk_slices(batch[column], chunk_bytes))


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the package root to the workers' ``PYTHONPATH`` in local mode.

    On a cluster, the package must be installed or shipped with ``--py-files``.
    """
    sc = spark.sparkContext
    package_root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and package_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, package_root])


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this package to the Arrow batches of each partition."""
    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, passing it null-free chunks."""
    add_package_to_worker_path(spark)

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        slices = chunk_slices(texts, chunk_bytes)
        return pa.concat_arrays([func(texts[rows]) for rows in slices])

    return apply_in_chunks(sanitize_text())
