"""Recommendation queries that need no training: they use ``holdout_scores`` or audio features."""

from pyspark.sql import DataFrame, SparkSession

from tracksieve.operators import ranking
from tracksieve.operators.cleaning import clean
from tracksieve.operators.neighbors import find_nearest_liked_tracks
from tracksieve.operators.weight_sweep import sweep_weights
from tracksieve.plans.reports import export_latest_run
from tracksieve.rules import GBT_MODEL, LIKED_POPULARITY_THRESHOLD
from tracksieve.schema import RECOMMENDATION_COLUMNS
from tracksieve.session import new_workspace_path
from tracksieve.sources.tables import read_features, read_table

GENRE_LIST_LENGTH = 10

_LISTED = ("track_id", *RECOMMENDATION_COLUMNS)


def _read_boosted_scores(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "holdout_scores").filter(
        f"model_name = '{GBT_MODEL}'"
    )


def _read_boosted_candidates(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.candidates(_read_boosted_scores(spark, tables)).select(
        "run_date", *_LISTED
    )


def filter_then_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all tracks that the GBT model predicts as liked, for each run."""
    ranked_df = ranking.full_ranking(
        _read_boosted_candidates(spark, tables), ["run_date"]
    )
    return ranked_df.select("run_date", "rank_no", *_LISTED, "candidates")


def top_recommendations_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export the latest run's top-N tracks to CSV and read them back, adding display names."""
    path = new_workspace_path(spark, "top-recommendations")
    exported_df = export_latest_run(_read_boosted_candidates(spark, tables), path)
    return exported_df.select("*", ranking.display_name())


def recommend_with_best_model(spark: SparkSession, tables: str) -> DataFrame:
    """Return each run's top-N tracks from the model with the highest F1 in that run."""
    top_df = ranking.best_model_lists(read_table(spark, tables, "holdout_scores"))
    return top_df.select("run_date", "rank_no", "model_name", *_LISTED)


def top_tracks_per_genre(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten candidates by engagement score for each run and genre."""
    group_cols = ["run_date", "track_genre"]
    top_df = ranking.most_engaging(
        _read_boosted_candidates(spark, tables), group_cols, GENRE_LIST_LENGTH
    )
    return top_df.select(
        *group_cols, "rank_no", *(name for name in _LISTED if name not in group_cols)
    )


def top_distinct_songs(spark: SparkSession, tables: str) -> DataFrame:
    """Return each run's top-N tracks after deduplicating releases of the same song."""
    songs_df = ranking.most_engaging_songs(
        _read_boosted_candidates(spark, tables), ["run_date"]
    )
    return songs_df.select("run_date", "rank_no", *_LISTED, "releases")


def ranking_precision(spark: SparkSession, tables: str) -> DataFrame:
    """Compute precision@k for filter-then-rank and for each stage on its own."""
    scores_df = read_table(spark, tables, "holdout_scores")
    return ranking.strategy_precision(scores_df, ["run_date", "model_name"])


def recommendation_churn(spark: SparkSession, tables: str) -> DataFrame:
    """Return the tracks that entered, left or stayed in the top N between consecutive runs."""
    return ranking.list_changes(_read_boosted_candidates(spark, tables))


def missed_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Return the GBT model's top false negatives by engagement score for each run."""
    top_df = ranking.most_engaging(
        ranking.missed(_read_boosted_scores(spark, tables)), ["run_date"]
    )
    return top_df.select("run_date", "rank_no", *_LISTED)


def genre_exposure(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how filtering and ranking each change a run's genre distribution."""
    return ranking.genre_shares(_read_boosted_scores(spark, tables), ["run_date"])


def similar_liked_tracks(spark: SparkSession, tables: str) -> DataFrame:
    """Find each track's ten nearest neighbors among liked tracks by audio features."""
    return find_nearest_liked_tracks(read_features(spark, tables))


def engagement_weight_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how the top-N liked tracks change with the engagement score weights."""
    tracks_df = clean(read_table(spark, tables, "raw_tracks"))
    return sweep_weights(tracks_df.filter(f"popularity > {LIKED_POPULARITY_THRESHOLD}"))
