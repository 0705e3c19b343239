"""Access to the handoff, the Parquet feature table written by ingest and read by training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksieve.schema import FEATURE_PREFIX, feature_columns, require_columns
from tracksieve.sources.files import get_commit_time
from tracksieve.sources.published import PublishedTable


def _resolve_data_path(spark: SparkSession, path: str) -> str:
    """Return the current version's path if the handoff has been refreshed, otherwise ``path``."""
    version = PublishedTable(spark, path).current()
    return version.path if version else path


def get_handoff_commit_time(spark: SparkSession, path: str) -> int | None:
    """Return the handoff's commit time, or None if it is missing or only partially written."""
    return get_commit_time(spark, _resolve_data_path(spark, path))


def require_committed_handoff(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` unless the job that wrote the handoff has committed it."""
    if get_handoff_commit_time(spark, path) is None:
        raise FileNotFoundError(
            f"the handoff at {path} is missing or half-written; ingest first"
        )


def read_handoff(spark: SparkSession, path: str) -> DataFrame:
    """Read a handoff and check that it has the label, engagement score and at least one feature."""
    handoff_df = spark.read.parquet(_resolve_data_path(spark, path))
    require_columns(handoff_df, ["liked", "engagement_score"], f"the handoff at {path}")
    if not feature_columns(handoff_df):
        raise ValueError(
            f"the handoff at {path} has no column that starts with {FEATURE_PREFIX}"
        )
    return _with_track_ids(handoff_df)


def _with_track_ids(handoff_df: DataFrame) -> DataFrame:
    """Derive missing track IDs from the file and row position; splits and tie-breaks need an ID."""
    columns = handoff_df.columns
    if "track_id" not in columns:
        surrogate_id = F.concat_ws(":", "_metadata.file_path", "_metadata.row_index")
        return handoff_df.withColumn("track_id", surrogate_id)
    if "file_id" in columns and "line_no" in columns:
        surrogate_id = F.concat_ws(":", "file_id", "line_no")
        return handoff_df.withColumn("track_id", F.coalesce("track_id", surrogate_id))
    return handoff_df
