"""Queries that analyze how liked tracks differ from other tracks."""

from pyspark.sql import DataFrame, SparkSession

from tracksieve.operators import hypothesis, profiles
from tracksieve.operators.cleaning import clean
from tracksieve.operators.components import compute_correlations
from tracksieve.operators.features import add_engineered_features
from tracksieve.operators.splitting import split_stratified
from tracksieve.plans.reports import export_hypothesis_tests
from tracksieve.schema import FEATURES, feature_columns
from tracksieve.session import new_workspace_path
from tracksieve.sources.tables import read_features, read_table


def hypothesis_tests(spark: SparkSession, tables: str) -> DataFrame:
    """Run Welch's t-test (liked vs. not liked) for each feature and export the ranked results."""
    path = new_workspace_path(spark, "hypothesis-tests")
    return export_hypothesis_tests(read_features(spark, tables), path)


def hypothesis_tests_by_genre(spark: SparkSession, tables: str) -> DataFrame:
    """Run Welch's t-tests per genre to check which findings hold after controlling for genre."""
    return hypothesis.grouped_tests(read_features(spark, tables), ["track_genre"])


def feature_effect_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each feature's effect direction and size, with differences in unscaled units."""
    tracks = add_engineered_features(clean(read_table(spark, tables, "raw_tracks")))
    return hypothesis.effect_sizes(tracks, FEATURES)


def feature_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise correlations across the features and popularity."""
    handoff = read_features(spark, tables)
    return compute_correlations(handoff, [*feature_columns(handoff), "popularity"])


def popularity_threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the class balance at each popularity threshold."""
    return profiles.sweep_popularity_thresholds(
        clean(read_table(spark, tables, "raw_tracks"))
    )


def like_rate_by_feature_decile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the like rate per feature decile, which also reveals nonlinear effects."""
    return profiles.like_rate_by_decile(read_features(spark, tables))


def predictor_strength(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the univariate test-set AUC for each feature and for genre."""
    return profiles.single_predictor_auc(split_stratified(read_features(spark, tables)))


def genre_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize likes, engagement and tempo distribution over all tracks listed in each genre."""
    return profiles.profile_genres(read_table(spark, tables, "raw_tracks"))


def artist_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return likes, engagement and the top track by engagement for each credited artist."""
    return profiles.profile_artists(read_features(spark, tables))
