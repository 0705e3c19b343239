"""File utilities that use the Hadoop FileSystem API so that they work on any storage backend."""

import json
import re
from collections.abc import Iterable, Iterator
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Versions of a published table alternate between these two directories.
VERSION_DIRS = ("blue", "green")

_SUCCESS_MARKER = "_SUCCESS"
_OWNER_MARKER = "_tracksieve"
_STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return the path's modification time in epoch milliseconds, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    return fs.getFileStatus(hadoop_path).getModificationTime()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return True if the path is a single file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def get_commit_time(spark: SparkSession, path: str) -> int | None:
    """Return the output's commit time in epoch milliseconds, or None if it is not committed.

    A directory is committed once it has a ``_SUCCESS`` marker. A single file counts as committed.
    """
    return get_modification_time(
        spark, path if is_file(spark, path) else f"{path}/{_SUCCESS_MARKER}"
    )


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return True if the output at the path is committed."""
    return get_commit_time(spark, path) is not None


def list_dir(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the entry names in a directory, or nothing if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            yield statuses.next().getPath().getName()


def contains_data(spark: SparkSession, path: str) -> bool:
    """Return True for a file or a non-empty directory, ignoring markers and temporary files."""
    return any(not name.startswith(("_", ".")) for name in list_dir(spark, path))


def list_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each data file of a table to a version built from its size and modification time."""
    files_df = spark.read.load(path, "binaryFile").selectExpr(
        "path", "concat(length, '-', unix_millis(modificationTime))"
    )
    return dict(sorted(files_df.collect()))


def exact_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_parquet_files(
    spark: SparkSession, file_paths: Iterable[str], schema: StructType | str
) -> DataFrame:
    """Read only the given Parquet files, without glob expansion."""
    return spark.read.schema(schema).parquet(*map(exact_path, file_paths))


def _is_managed_output(spark: SparkSession, path: str) -> bool:
    """Return True if the path has the owner marker or holds only managed version directories."""
    return get_modification_time(spark, f"{path}/{_OWNER_MARKER}") is not None or all(
        name in VERSION_DIRS
        and not is_file(spark, path)
        and _is_managed_output(spark, f"{path}/{name}")
        for name in list_dir(spark, path)
    )


def overwrite_output(
    df: DataFrame, path: str, file_format: str, **options: Any
) -> None:
    """Overwrite the output at ``path``, passing ``options`` to ``DataFrameWriter.save``.

    Every output gets an owner marker, and a non-empty path without one is rejected. While Spark
    rewrites the directory, a temporary sibling marker allows an interrupted write to be retried.
    """
    spark = df.sparkSession
    fs, output_dir = _resolve_hadoop_path(spark, path)
    output_dir = fs.makeQualified(output_dir)
    _, temp_marker = _resolve_hadoop_path(
        spark, f"{output_dir.getParent()}/{_OWNER_MARKER}-{quote(output_dir.getName())}"
    )
    if not fs.exists(temp_marker) and not _is_managed_output(spark, path):
        raise FileExistsError(
            f"{path} is no earlier output, but has {next(list_dir(spark, path))}"
        )
    fs.create(temp_marker, True).close()
    df.write.save(path, file_format, "overwrite", **_STATIC_OVERWRITE_OPTIONS | options)
    fs.create(_resolve_hadoop_path(spark, f"{path}/{_OWNER_MARKER}")[1], True).close()
    fs.delete(temp_marker, False)


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    overwrite_output(df, path, "parquet")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json_document(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, such as a manifest or fitted parameters, to a single file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def read_json_document(spark: SparkSession, path: str) -> Any | None:
    """Read a JSON document, returning None if it is missing or only partially written."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
