"""Check that batch scoring of GBT models matches Spark ML's row-by-row scoring."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tests.helpers import assert_same_table
from tests.learnable_tables import SMALL_MODEL_SETTINGS
from tracksieve.models.experiment import Experiment
from tracksieve.models.learners import Boosting
from tracksieve.models.like_model import LikeModel
from tracksieve.operators.splitting import split_stratified
from tracksieve.plans.releases import score_releases
from tracksieve.session import new_workspace_path, create_small_dataframe
from tracksieve.sources.tables import read_features, table_path
from tracksieve.streaming import feed

SETTINGS = replace(SMALL_MODEL_SETTINGS, boosting=Boosting(trees=2, depth=2))


@pytest.fixture(scope="module")
def split(spark, learnable):
    return split_stratified(read_features(spark, learnable))


def row_by_row(model, input_df):
    scored_df = model.classifier.transform(input_df)
    like_probability = vector_to_array(F.col("probability"))[1]
    return scored_df.withColumn("like_probability", like_probability).drop(
        "probability"
    )


def assert_batch_scoring_matches_spark_ml(monkeypatch, job):
    """Assert that the job matches Spark ML's scores without calling the GBT model's ``transform``."""
    with monkeypatch.context() as patch:
        patch.setattr(LikeModel, "_with_probability", row_by_row, raising=False)
        expected = job().toArrow()
    assert expected.num_rows
    monkeypatch.setattr(
        GBTClassificationModel, "transform", lambda *_: pytest.fail("row by row")
    )
    assert_same_table(job(), expected)


@pytest.mark.parametrize("depth", [0, 9])
def test_scores_match_spark_ml_at_split_threshold_boundaries(
    spark, learnable, tmp_path, depth
):
    experiment = Experiment.prepare(read_features(spark, learnable), SETTINGS)
    model = experiment.fit(Boosting(trees=2, depth=depth))
    model.save(spark, str(tmp_path))
    nodes_df = spark.read.parquet(f"{tmp_path}/classifier/data")
    thresholds = np.ravel(
        nodes_df.select(F.explode("nodeData.split.leftCategoriesOrThreshold")).collect()
    )
    values = [*thresholds, *np.nextafter(thresholds, np.inf), np.inf, -np.inf, np.nan]
    input_df = create_small_dataframe(
        spark,
        ((n, [value] * 8) for n, value in enumerate(values)),
        "n int, _input array<double>",
    ).withColumn("features", array_to_vector(F.col("_input")))
    assert_same_table(
        model._with_probability(input_df).select("n", "like_probability"),
        row_by_row(model, input_df).select("n", "like_probability"),
    )
