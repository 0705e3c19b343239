"""Tests for the classifiers: held-out accuracy, data leakage and explainability."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import learnable_tables, odd_tables
from tests.helpers import (
    assert_same_table,
    f1,
    brute_force_auc,
    read_features_with_split,
)
from tests.learnable_tables import SMALL_MODEL_SETTINGS
from tracksieve.models import learners
from tracksieve.models.experiment import (
    Experiment,
    cross_validate_unscaled,
    score_out_of_fold,
)
from tracksieve.models.learners import TASK_ROW_TREES, TASK_ROWS, Boosting, Forest
from tracksieve.models.like_model import LikeModel
from tracksieve.operators.cleaning import clean
from tracksieve.operators.features import add_engineered_features
from tracksieve.operators.splitting import ClassCounts, split_stratified
from tracksieve.queries.features_sql import STANDARDIZE_ON_TRAIN
from tracksieve.schema import SCALED_FEATURES
from tracksieve.sources.tables import read_features, read_table


@pytest.fixture(scope="module")
def experiment(spark, learnable):
    return Experiment.prepare(read_features(spark, learnable), SMALL_MODEL_SETTINGS)


@pytest.fixture(scope="module")
def boosted(experiment):
    return experiment.fit(SMALL_MODEL_SETTINGS.boosting)


@pytest.mark.usefixtures("spark")
def test_default_settings_are_passed_to_estimators():
    forest = Forest().estimator(8, 42)
    boosting = Boosting().estimator(8, 42)
    assert (forest.getNumTrees(), forest.getMaxDepth(), forest.getSeed()) == (
        200,
        12,
        42,
    )
    assert (forest.getMinInstancesPerNode(), forest.getFeatureSubsetStrategy()) == (
        5,
        "2",
    )
    assert (boosting.getMaxIter(), boosting.getMaxDepth(), boosting.getStepSize()) == (
        300,
        6,
        0.05,
    )
    assert (boosting.getSubsamplingRate(), boosting.getFeatureSubsetStrategy()) == (
        0.8,
        "0.8",
    )


@pytest.mark.parametrize("rows", [1, 32_000, 3_200_000, 320_000_000, 10**11])
def test_training_tasks_stay_within_cache_limits(rows):
    for forest in (Forest(), Forest(trees=2_000)):
        assert rows * forest.trees / forest.training_tasks(rows) <= TASK_ROW_TREES
    assert rows / Boosting().training_tasks(rows) <= TASK_ROWS


def test_concurrent_fits_use_fewer_tasks_within_row_limit():
    tasks = Boosting().training_tasks
    assert (tasks(3_200_000), tasks(3_200_000, fits=5)) == (32, 8)
    assert tasks(32_000, fits=5) == tasks(32_000)
    assert 10**9 / tasks(10**9, fits=5) <= TASK_ROWS


def test_settings_reject_single_fold():
    with pytest.raises(ValueError, match="at least 2 folds"):
        replace(SMALL_MODEL_SETTINGS, folds=1)


def test_class_weights():
    counts = ClassCounts(not_liked=80, liked=20)
    assert Forest().class_weights(counts) == (0.625, 2.5)
    assert Boosting().class_weights(counts) == (1, 4)


def test_training_is_independent_of_test_set_popularity_and_file_layout(
    spark, learnable, experiment, boosted, tmp_path
):
    test_ids = set(
        read_features_with_split(learnable).query("split_name == 'test'").track_id
    )
    rows = [
        row
        | {"popularity": 0, "engagement_score": 0.0}
        | (dict.fromkeys(SCALED_FEATURES, 9.0) if row["track_id"] in test_ids else {})
        for row in learnable_tables.track_features()
    ]
    tables = odd_tables.write_table(tmp_path, "track_features", rows, files=5)
    modified_df = read_features(spark, tables)
    refitted = Experiment.prepare(modified_df, SMALL_MODEL_SETTINGS).fit(
        SMALL_MODEL_SETTINGS.boosting
    )
    assert_same_table(
        refitted.score(experiment.split.test), boosted.score(experiment.split.test)
    )


@pytest.mark.parametrize(
    "learner", [SMALL_MODEL_SETTINGS.forest, SMALL_MODEL_SETTINGS.boosting], ids=repr
)
def test_save_load_round_trip_preserves_scores(spark, experiment, tmp_path, learner):
    with pytest.raises(FileNotFoundError):
        LikeModel.load(spark, str(tmp_path))
    model = experiment.fit(learner)
    model.save(spark, str(tmp_path))
    loaded = LikeModel.load(spark, str(tmp_path))
    assert_same_table(
        loaded.score(experiment.split.test), model.score(experiment.split.test)
    )


def test_large_forest_splits_into_subforests_that_need_fewer_histograms():
    row_count, forest = 3_200_000, Forest()
    subforests = forest.parts(row_count)
    assert subforests == [replace(forest, trees=25)] * 8 and forest.parts(32_000) == [
        forest
    ]
    num_tasks = learners.min_training_partitions(row_count, subforests[0].trees)
    assert (
        num_tasks == forest.training_tasks(row_count) / 8
        and row_count * 25 / num_tasks <= TASK_ROW_TREES
    )


def test_subforest_ensemble_averages_all_trees_and_can_be_saved_and_loaded(
    spark, experiment, tmp_path, monkeypatch
):
    monkeypatch.setattr(learners, "TASK_ROW_TREES", 4_000)
    monkeypatch.setattr(learners, "PART_TREES", 3)
    model = experiment.fit(Forest(trees=5, depth=3))
    test_df = experiment.split.test
    trees = [tree for subforest in model.classifier.stages for tree in subforest.trees]
    assert len({tree.toDebugString.partition("\n")[2] for tree in trees}) == 5
    sample_df = test_df.orderBy("track_id").limit(5)
    expected_probabilities = [
        np.mean([tree.predictProbability(row.features)[1] for tree in trees])
        for row in model.examples(sample_df).collect()
    ]
    np.testing.assert_allclose(
        model.score(sample_df).toPandas().like_probability, expected_probabilities
    )
    assert model.score(test_df).columns == [
        *test_df.columns,
        "like_probability",
        "predicted_liked",
    ]
    assert model.importances().sum() == pytest.approx(1)
    model.save(spark, str(tmp_path))
    assert_same_table(
        LikeModel.load(spark, str(tmp_path)).score(test_df), model.score(test_df)
    )


def assert_folds_cover_train_set(report_df, train_pdf):
    folds = report_df.toPandas().sort_values("fold_no")
    assert list(folds.fold_no) == [0, 1, 2, 3, 4]
    for class_counts, label in ((folds.tp + folds.fn, 1), (folds.fp + folds.tn, 0)):
        assert class_counts.sum() == (train_pdf.liked == label).sum()
        assert class_counts.max() - class_counts.min() <= 1
    np.testing.assert_allclose(
        folds.f1, 2 * folds.tp / (2 * folds.tp + folds.fp + folds.fn)
    )
    np.testing.assert_allclose(folds.mean_f1, np.mean(folds.f1))
    np.testing.assert_allclose(folds.std_f1, np.std(folds.f1))
    assert folds.f1.mean() > 0.55


def test_validation_fold_does_not_leak_into_scaling_or_pca(
    spark, learnable, monkeypatch
):
    original_score = LikeModel.score_unscaled
    fitted_params = []

    def score_spy(model, tracks_df):
        fitted_params.append(
            np.concatenate(
                [*model.scaling.moments.values(), *model.components.loadings]
            )
        )
        return original_score(model, tracks_df)

    monkeypatch.setattr(LikeModel, "score_unscaled", score_spy)
    settings = replace(SMALL_MODEL_SETTINGS, folds=2, concurrent_fits=1)
    tracks_df = add_engineered_features(
        clean(read_table(spark, learnable, "raw_tracks"))
    )
    first_fold_df = split_stratified(tracks_df, folds=2).train.where("fold_no = 0")
    in_first_fold = F.col("track_id").isin(
        [row.track_id for row in first_fold_df.collect()]
    )
    modified_energy = F.when(in_first_fold, F.col("tempo")).otherwise(F.col("energy"))
    modified_df = tracks_df.withColumn("energy", modified_energy)
    for df in (tracks_df, modified_df):
        cross_validate_unscaled(df, Forest(trees=1, depth=1), settings)
    np.testing.assert_allclose(fitted_params[2], fitted_params[0], atol=1e-9)
    assert not np.allclose(fitted_params[3], fitted_params[1], atol=0.1)


def test_validation_fold_does_not_leak_into_training(spark, learnable):
    """A deep forest memorizes random labels, so leakage would push the AUC above chance."""
    random_labels_df = read_features(spark, learnable).withColumn(
        "liked", F.expr("pmod(hash(track_id), 2)")
    )
    deep_forest = Forest(trees=8, depth=12, min_split_rows=2)
    scores = score_out_of_fold(
        random_labels_df, deep_forest, replace(SMALL_MODEL_SETTINGS, folds=2)
    ).toPandas()
    assert len(scores) == scores.track_id.nunique() == random_labels_df.count()
    assert brute_force_auc(scores.liked, scores.like_probability) == pytest.approx(
        0.5, abs=0.06
    )
