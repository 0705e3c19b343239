"""Training setup and cross-validation for a handoff dataset."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tracksieve.models.learners import (
    DEFAULT_SETTINGS,
    Boosting,
    Learner,
    TrainingSettings,
)
from tracksieve.models.like_model import LikeModel
from tracksieve.operators.components import Components
from tracksieve.operators.evaluation import compute_outcome_counts, with_f1_stats
from tracksieve.operators.scaling import Scaling
from tracksieve.operators.splitting import (
    ClassCounts,
    Split,
    count_classes,
    assign_stratified_folds,
    split_stratified,
)
from tracksieve.schema import FEATURES, feature_columns
from tracksieve.session import JobPool, materialize
from tracksieve.sources.scratch import ScratchSpace

# Futures for each fold's scored tracks, in fold order.
PendingFolds = Sequence[Future[DataFrame]]

_VALIDATION_COLUMNS = ("track_id", "fold_no", "liked", "like_probability")


class _FoldSplit(NamedTuple):
    """One fold's validation set, training set (all other folds) and training class counts."""

    held_out: DataFrame
    rest: DataFrame
    rest_rows: ClassCounts


@dataclass(frozen=True)
class Experiment:
    """The split, folds and components shared by all models in a training run."""

    split: Split
    components: Components
    settings: TrainingSettings

    @classmethod
    def prepare(
        cls, handoff: DataFrame, settings: TrainingSettings = DEFAULT_SETTINGS
    ) -> "Experiment":
        """Split the handoff dataset and fit the components on the training set."""
        split = split_stratified(
            handoff, settings.test_size, settings.folds, settings.seed
        )
        components = Components.fit(
            split.train, feature_columns(handoff), settings.components
        )
        return cls(split, components, settings)

    def pool(self, *learners: Learner) -> JobPool:
        """Create a job pool sized to run as many concurrent fits as the cluster allows."""
        spark = self.split.tracks.sparkSession
        return create_training_pool(
            spark, sum(self.split.train_rows), self.settings, *learners
        )

    def fit(self, learner: Learner) -> LikeModel:
        """Train a model on the full training set."""
        return LikeModel.fit(
            self.split.train,
            self.split.train_rows,
            self.components,
            learner,
            self.settings.seed,
        )

    def start_folds(self, pool: JobPool, learner: Learner) -> PendingFolds:
        """Submit an out-of-fold scoring job for each fold, using the shared components.

        The boosted model takes its class weight from the full training set, whereas the forest
        balances classes within each fold's training data.
        """

        def score_fold(fold: _FoldSplit) -> DataFrame:
            counts = (
                self.split.train_rows
                if isinstance(learner, Boosting)
                else fold.rest_rows
            )
            model = _fit_fold(fold, counts, self.components, learner, self.settings)
            return model.score_in_any_order(fold.held_out).select(*_VALIDATION_COLUMNS)

        folds = _build_fold_splits(
            self.split.train, self.split.train_rows, self.settings.folds
        )
        return _submit_fold_scoring(pool, folds, score_fold)

    def cross_validate(self, learner: Learner) -> DataFrame:
        """Cross-validate one learner and return the result of ``build_fold_report``."""
        with self.pool(learner) as pool:
            return build_fold_report(self.start_folds(pool, learner))


def create_training_pool(
    spark: SparkSession, num_tracks: int, settings: TrainingSettings, *learners: Learner
) -> JobPool:
    """Create a job pool that runs as many concurrent fits on ``num_tracks`` as the cluster allows.

    The pool is sized for the given learners, defaulting to both learners in ``settings``.
    """
    learners = learners or (settings.forest, settings.boosting)
    tracks_per_core = min(learner.cached_tracks_per_core for learner in learners)
    cache_capacity = spark.sparkContext.defaultParallelism * tracks_per_core
    return JobPool(
        spark, settings.concurrent_fits or max(1, cache_capacity // max(num_tracks, 1))
    )


def _build_fold_splits(
    tracks_with_folds: DataFrame, counts: ClassCounts, num_folds: int
) -> list[_FoldSplit]:
    return [
        _FoldSplit(
            held_out=tracks_with_folds.filter(f"fold_no = {fold_no}"),
            rest=tracks_with_folds.filter(f"fold_no != {fold_no}"),
            rest_rows=counts.outside_fold(fold_no, num_folds),
        )
        for fold_no in range(num_folds)
    ]


def _submit_fold_scoring(
    pool: JobPool,
    folds: list[_FoldSplit],
    score_fold: Callable[[_FoldSplit], DataFrame],
) -> PendingFolds:
    """Submit one job per fold, materializing its scores eagerly so its model can be released."""
    return [
        pool.submit(lambda fold_split: materialize(score_fold(fold_split)), fold)
        for fold in folds
    ]


def fold_scores(folds: PendingFolds) -> DataFrame:
    """Wait for all folds and return the union of their scored tracks."""
    return reduce(DataFrame.unionByName, (fold.result() for fold in folds))


def build_fold_report(folds: PendingFolds) -> DataFrame:
    """Return outcome counts and F1 per fold, including empty folds, with F1 summary statistics."""
    scores = fold_scores(folds)
    all_folds = scores.sparkSession.range(len(folds)).selectExpr("int(id) AS fold_no")
    counts = all_folds.join(
        compute_outcome_counts(scores, ["fold_no"]), "fold_no", "left"
    ).fillna(0)
    return with_f1_stats(counts, []).orderBy("fold_no")


def _fit_fold(
    fold: _FoldSplit,
    counts: ClassCounts,
    components: Components,
    learner: Learner,
    settings: TrainingSettings,
) -> LikeModel:
    """Fit one fold. Boosting shares cores across folds; a forest parallelizes internally."""
    concurrent_folds = min(settings.folds, settings.concurrent_fits or settings.folds)
    concurrent_fits = concurrent_folds if isinstance(learner, Boosting) else 1
    return LikeModel.fit(
        fold.rest, counts, components, learner, settings.seed, concurrent_fits
    )


def _fit_fold_pipeline(
    fold: _FoldSplit, learner: Learner, settings: TrainingSettings
) -> LikeModel:
    components = Components.fit(
        fold.rest, feature_columns(fold.rest), settings.components
    )
    return _fit_fold(fold, fold.rest_rows, components, learner, settings)


def cross_validate_unscaled(
    tracks: DataFrame, learner: Learner, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cross-validate on unscaled engineered features without data leakage.

    Scaling, components and class weights are all refitted on each fold's training data.
    """

    def score_fold(fold: _FoldSplit) -> DataFrame:
        scaled_fold = fold._replace(rest=Scaling.fit(fold.rest).apply(fold.rest))
        model = _fit_fold_pipeline(scaled_fold, learner, settings)
        return model.score_unscaled(fold.held_out).select(*_VALIDATION_COLUMNS)

    with ScratchSpace(tracks.sparkSession) as scratch:
        stored = scratch.store(tracks.select("track_id", "liked", *FEATURES))
        split = split_stratified(
            stored, settings.test_size, settings.folds, settings.seed
        )
        # Materialize: a fold filter hashes each ID once per cutoff, and each fold is rescanned.
        tracks_with_folds = materialize(split.train.drop("split_name"))
    folds = _build_fold_splits(tracks_with_folds, split.train_rows, settings.folds)
    with create_training_pool(
        tracks.sparkSession, sum(split.train_rows), settings, learner
    ) as pool:
        return build_fold_report(_submit_fold_scoring(pool, folds, score_fold))


def score_out_of_fold(
    handoff: DataFrame, learner: Learner, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each track with its ``fold_no``, scored by a pipeline fitted on the other folds.

    Both the components and the model are refitted per fold. The feature columns are dropped.
    """

    def score_fold(fold: _FoldSplit) -> DataFrame:
        model = _fit_fold_pipeline(fold, learner, settings)
        return model.score_in_any_order(fold.held_out).drop(*model.components.columns)

    counts = count_classes(handoff)
    folds = _build_fold_splits(
        assign_stratified_folds(handoff, settings.folds, settings.seed),
        counts,
        settings.folds,
    )
    with create_training_pool(
        handoff.sparkSession, sum(counts), settings, learner
    ) as pool:
        return fold_scores(_submit_fold_scoring(pool, folds, score_fold))
