"""Explainability reports for a saved model, generated without retraining."""

from pyspark.sql import DataFrame

from tracksieve.models import inspection
from tracksieve.models.like_model import LikeModel
from tracksieve.operators.splitting import split_stratified
from tracksieve.rules import GBT_MODEL, SEED, TEST_SIZE
from tracksieve.sources.files import overwrite_parquet


def explain_model(
    handoff: DataFrame,
    model_path: str,
    output_dir: str,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
) -> None:
    """Write ``importances``, ``shuffle_importance`` and, for a GBT model, ``loss_curve``.

    Pass the same ``handoff``, ``test_size`` and ``seed`` used for training; otherwise training
    rows will leak into the test set.
    """
    spark = handoff.sparkSession
    model = LikeModel.load(spark, model_path)
    split = split_stratified(handoff, test_size, seed=seed)
    overwrite_parquet(
        inspection.input_importance(spark, model), f"{output_dir}/importances"
    )
    permutation_importance = inspection.shuffle_importance(model, split.test, seed)
    overwrite_parquet(permutation_importance, f"{output_dir}/shuffle_importance")
    if model.name == GBT_MODEL:
        overwrite_parquet(
            inspection.loss_curve(model, split), f"{output_dir}/loss_curve"
        )
