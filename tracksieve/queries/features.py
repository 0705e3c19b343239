"""Queries for feature engineering, scaling, train/test splitting, PCA and publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksieve.models.experiment import Experiment
from tracksieve.operators import splitting
from tracksieve.operators.cleaning import clean
from tracksieve.operators.components import component_names
from tracksieve.operators.features import add_engineered_features
from tracksieve.operators.profiles import aggregate_by_genre
from tracksieve.operators.quality import handoff_summary
from tracksieve.operators.scaling import Scaling, compute_feature_stats
from tracksieve.rules import NUM_COMPONENTS, NUM_FOLDS
from tracksieve.schema import DERIVED_FEATURES, FEATURES, SCALED_FEATURES
from tracksieve.session import materialize, new_workspace_path
from tracksieve.sources.genre_table import GenrePartitionedTable
from tracksieve.sources.tables import read_features, read_table


def engineer_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the label, engagement score and unscaled derived features for each clean track."""
    return add_engineered_features(
        clean(read_table(spark, tables, "raw_tracks"))
    ).select(
        "row_id",
        "track_id",
        "popularity",
        "liked",
        "popularity_norm",
        "engagement_score",
        *DERIVED_FEATURES
    )


def scaler_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Return the mean and standard deviation used to standardize each feature during ingest."""
    return compute_feature_stats(
        add_engineered_features(clean(read_table(spark, tables, "raw_tracks")))
    )


def standardize_on_train(spark: SparkSession, tables: str) -> DataFrame:
    """Standardize all clean tracks using only training-set statistics to avoid data leakage."""
    base_columns = ("row_id", "track_id", "liked")
    tracks = add_engineered_features(clean(read_table(spark, tables, "raw_tracks")))
    split = splitting.split_stratified(
        materialize(tracks.select(*base_columns, *FEATURES))
    )
    return (
        Scaling.fit(split.train)
        .apply(split.tracks)
        .select(*base_columns, "split_name", *SCALED_FEATURES)
    )


def load_feature_handoff(spark: SparkSession, tables: str) -> DataFrame:
    """Return the row count, class balance and feature columns of the validated handoff table."""
    return handoff_summary(read_features(spark, tables))


def stratified_split(spark: SparkSession, tables: str) -> DataFrame:
    """Assign tracks to a reproducible train/test split, with exactly 80% of each class in train."""
    split = splitting.split_stratified(read_features(spark, tables))
    return split.tracks.select("track_id", "liked", "split_name")


def stable_hash_split(spark: SparkSession, tables: str) -> DataFrame:
    """Split tracks roughly 80/20 by hash, so assignments stay stable as the catalog grows."""
    tracks = splitting.split_by_hash(read_features(spark, tables))
    return tracks.select("track_id", "liked", "draw", "split_name")


def stratified_folds(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each training track to a cross-validation fold, stratified by class."""
    split = splitting.split_stratified(read_features(spark, tables), folds=NUM_FOLDS)
    return split.train.select("track_id", "liked", "fold_no")


def songs_across_split(spark: SparkSession, tables: str) -> DataFrame:
    """Find re-released songs that appear in both train and test under the stratified split."""
    return splitting.find_leaked_songs(
        splitting.split_stratified(read_features(spark, tables))
    )


def class_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the class weights that the two models use to correct for class imbalance."""
    return splitting.build_class_weight_table(read_features(spark, tables))


def pca_scree(spark: SparkSession, tables: str) -> DataFrame:
    """Return the explained variance of each principal component of the training set."""
    return Experiment.prepare(read_features(spark, tables)).components.scree(spark)


def pca_loadings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the feature loadings of each principal component."""
    return Experiment.prepare(read_features(spark, tables)).components.loading_table(
        spark
    )


def pca_project(spark: SparkSession, tables: str) -> DataFrame:
    """Return each track's PCA projection, or no rows if the training set has zero variance."""
    experiment = Experiment.prepare(read_features(spark, tables))
    component_columns = component_names(NUM_COMPONENTS)
    projected = experiment.components.project(experiment.split.tracks)
    if not experiment.components.names:
        projected = projected.limit(0).withColumns(
            dict.fromkeys(component_columns, F.lit(0.0))
        )
    return projected.select("track_id", "liked", "split_name", *component_columns)


def publish_features_by_genre(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the handoff by genre, overwrite its largest partition and summarize the result."""
    handoff = read_features(spark, tables)
    table = GenrePartitionedTable(spark, new_workspace_path(spark, "features-by-genre"))
    table.replace_all(handoff)
    largest_genre = (
        aggregate_by_genre(handoff).agg(F.max_by("track_genre", "tracks")).first()[0]
    )
    table.replace_genres(
        handoff.filter(F.coalesce("track_genre", F.lit("")) == (largest_genre or ""))
    )
    return aggregate_by_genre(table.read())
