"""Readers for named Parquet tables stored under a common directory."""

from pyspark.sql import DataFrame, SparkSession

from tracksieve import schema
from tracksieve.sources.handoff import read_handoff

_SCHEMAS = {
    "raw_tracks": schema.CATALOG_SCHEMA,
    "track_updates": schema.FEED_SCHEMA,
    "track_lines": schema.DELIVERY_SCHEMA,
    "holdout_scores": schema.HOLDOUT_SCORE_SCHEMA,
    "fold_scores": schema.FOLD_SCORE_SCHEMA,
}


def table_path(base_dir: str, table_name: str) -> str:
    """Return the table's path, which may be a single file or a directory."""
    return f"{base_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    """Read a fixed-schema table using its declared schema."""
    return spark.read.schema(_SCHEMAS[table_name]).parquet(
        table_path(base_dir, table_name)
    )


def read_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read and validate the ``track_features`` handoff. Its stored schema defines the features."""
    return read_handoff(spark, table_path(base_dir, "track_features"))
