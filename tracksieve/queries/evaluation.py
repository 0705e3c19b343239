"""Queries that evaluate the predictions stored in ``holdout_scores`` and ``fold_scores``."""

from pyspark.sql import DataFrame, SparkSession

from tracksieve.operators import evaluation, roc
from tracksieve.operators.bootstrap import bootstrap_f1_difference
from tracksieve.session import new_workspace_path
from tracksieve.sources.manifests import read_run_manifests, write_run_manifests
from tracksieve.sources.tables import read_table

RUN_AND_MODEL = ("run_date", "model_name")


def confusion_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the confusion matrix for each run and model."""
    return evaluation.confusion_matrix(
        read_table(spark, tables, "holdout_scores"), RUN_AND_MODEL
    )


def class_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support, with averages, for each run and model."""
    return evaluation.per_class_report(
        read_table(spark, tables, "holdout_scores"), RUN_AND_MODEL
    )


def roc_points(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the full ROC curve for each run and model."""
    return roc.curve(read_table(spark, tables, "holdout_scores"), RUN_AND_MODEL)


def roc_corner_points(spark: SparkSession, tables: str) -> DataFrame:
    """Compute ROC curves for plotting, dropping intermediate points between two equal steps."""
    return roc.curve(
        read_table(spark, tables, "holdout_scores"), RUN_AND_MODEL, corners_only=True
    )


def run_manifests(spark: SparkSession, tables: str) -> DataFrame:
    """Write and read back each run's manifest: F1 and AUC for both models, and the best model."""
    path = new_workspace_path(spark, "manifests")
    metrics = roc.model_metrics(
        read_table(spark, tables, "holdout_scores"), RUN_AND_MODEL
    )
    write_run_manifests(evaluation.compare_models(metrics, ["run_date"]), path)
    return read_run_manifests(spark, path)


def cv_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute F1 for each stored cross-validation fold, with the mean and standard deviation."""
    return evaluation.summarize_folds(
        read_table(spark, tables, "fold_scores"), RUN_AND_MODEL
    )


def metrics_by_genre(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model's F1 and AUC per genre to find where it underperforms."""
    scores = read_table(spark, tables, "holdout_scores")
    return roc.model_metrics(scores, [*RUN_AND_MODEL, "track_genre"])


def decision_threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model's F1 at every decision threshold and flag the best threshold."""
    return evaluation.sweep_decision_thresholds(
        read_table(spark, tables, "holdout_scores"), RUN_AND_MODEL
    )


def probability_calibration(spark: SparkSession, tables: str) -> DataFrame:
    """Compare predicted probabilities with observed like rates."""
    return evaluation.calibration(
        read_table(spark, tables, "holdout_scores"), RUN_AND_MODEL
    )


def approx_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a fast approximation of each model's AUC, with guaranteed bounds."""
    return roc.bounded_auc(read_table(spark, tables, "holdout_scores"), RUN_AND_MODEL)


def f1_bootstrap_interval(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the GBT model's F1 gain in each run, with a 95% bootstrap confidence interval."""
    return bootstrap_f1_difference(
        read_table(spark, tables, "holdout_scores"), ["run_date"]
    )
