"""Intermediate tables stored in the session's shared directory to survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tracksieve.session import new_workspace_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as each query ends, rather than at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _write(df: DataFrame, path: str) -> DataFrame:
    with releasing_shuffles(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in a new workspace and read it back."""
    return _write(df, new_workspace_path(df.sparkSession, prefix))


class ScratchSpace:
    """A temporary workspace for intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_workspace_path(spark, "scratch")
        self._numbers = count()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet in this workspace and read it back."""
        return _write(df, f"{self._folder}/{next(self._numbers)}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        scratch_dir = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        scratch_dir.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            scratch_dir, True
        )
