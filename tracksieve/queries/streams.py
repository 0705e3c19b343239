"""Queries that run a streaming job over all available files and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tracksieve.models.learners import DEFAULT_SETTINGS, TrainingSettings
from tracksieve.plans.recommend import train_from_raw
from tracksieve.session import new_workspace_path
from tracksieve.sources.tables import read_features, read_table, table_path
from tracksieve.streaming import feed, handoff
from tracksieve.streaming.runtime import StreamJobConfig


def _create_stream_job(
    spark: SparkSession, tables: str, source: str
) -> StreamJobConfig:
    return StreamJobConfig(
        spark, table_path(tables, source), new_workspace_path(spark, "stream")
    )


def stream_ingest_updates(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest valid updates exactly once, casting types and adding features; quarantine the rest."""
    job = _create_stream_job(spark, tables, "track_updates")
    feed.start_ingest(job).awaitTermination()
    return feed.read_accepted_updates(job)


def stream_top_tracks(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top-N liked tracks by engagement score once all updates are processed."""
    job = _create_stream_job(spark, tables, "track_updates")
    feed.start_top_list(job).awaitTermination()
    return job.read_published()


def stream_daily_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report the feed's volume, late rows, rejected rows and class balance by fetch date."""
    job = _create_stream_job(spark, tables, "track_updates")
    feed.start_daily_audit(job).awaitTermination()
    return job.read_published()


def stream_hypothesis_tests(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update the t-tests of liked vs. not-liked tracks as handoff files arrive."""
    job = _create_stream_job(spark, tables, "track_features")
    handoff.start_hypothesis_tests(
        job, read_features(spark, tables).schema
    ).awaitTermination()
    return job.read_published()


def stream_score_tracks(
    spark: SparkSession, tables: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train a model on the catalog, save it, and use it to score each valid update exactly once."""
    raw_df = read_table(spark, tables, "raw_tracks")
    model_path = train_from_raw(raw_df, new_workspace_path(spark, "model"), settings)
    job = _create_stream_job(spark, tables, "track_updates")
    feed.start_scoring(job, model_path).awaitTermination()
    return feed.read_scored_updates(job)
