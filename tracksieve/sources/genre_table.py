"""The handoff partitioned by genre, so that each genre can be read or overwritten independently."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracksieve.sources.files import (
    read_json_document,
    overwrite_output,
    write_json_document,
)

_PARTITION_COLUMN = "genre_folder"
_MAX_SLUG_LENGTH = 40


def _genre_partition_value(genre: Column) -> Column:
    """Build a short ASCII partition value, with a hash suffix to avoid directory name collisions."""
    genre = F.coalesce(genre, F.lit(""))
    slug = F.substring(
        F.regexp_replace(genre, "[^A-Za-z0-9]+", "-"), 1, _MAX_SLUG_LENGTH
    )
    return F.concat_ws("_", slug, F.md5(genre))


@dataclass(frozen=True)
class GenrePartitionedTable:
    """A Parquet table partitioned by genre. Null and empty genres share a partition."""

    spark: SparkSession
    path: str

    def replace_all(self, tracks_df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(tracks_df, "static")
        write_json_document(
            self.spark, f"{self.path}/_schema.json", tracks_df.schema.jsonValue()
        )

    def replace_genres(self, tracks_df: DataFrame) -> None:
        """Overwrite only the partitions for the genres present in ``tracks_df``."""
        self._write(tracks_df.select(self._schema().names), "dynamic")

    def read(self) -> DataFrame:
        """Read all tracks."""
        return self._scan().drop(_PARTITION_COLUMN)

    def read_genre(self, genre: str | None) -> DataFrame:
        """Read the tracks of one genre, using partition pruning to skip the others."""
        return (
            self._scan()
            .filter(F.col(_PARTITION_COLUMN) == _genre_partition_value(F.lit(genre)))
            .drop(_PARTITION_COLUMN)
        )

    def _write(self, tracks_df: DataFrame, overwrite_mode: str) -> None:
        # Rebalance to write each small genre as one file and split skewed genres across tasks.
        rebalanced_df = tracks_df.withColumn(
            _PARTITION_COLUMN, _genre_partition_value(F.col("track_genre"))
        ).hint("rebalance", _PARTITION_COLUMN)
        options = {
            "partitionBy": _PARTITION_COLUMN,
            "partitionOverwriteMode": overwrite_mode,
        }
        overwrite_output(rebalanced_df, self.path, "parquet", **options)

    def _schema(self) -> StructType:
        schema_json = read_json_document(self.spark, f"{self.path}/_schema.json")
        if schema_json is None:
            raise FileNotFoundError(f"no finished genre table at {self.path}")
        return StructType.fromJson(schema_json)

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(
            self._schema().add(_PARTITION_COLUMN, "string")
        ).parquet(self.path)
