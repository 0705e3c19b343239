"""Binary classification metrics and probability calibration.

The input has the true label in ``liked`` and the model's ``like_probability``. Reports are grouped
by ``group_columns``, such as run and model, and start with counts that Spark aggregates map-side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracksieve.functions.statistics import f1_sql, safe_divide_sql
from tracksieve.rules import (
    GBT_MODEL,
    DECISION_THRESHOLD,
    RANDOM_FOREST_MODEL,
    MODEL_NAMES,
)

PREDICTED_LIKED_SQL = f"like_probability > {DECISION_THRESHOLD}d"

_CALIBRATION_BINS = 10


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep the rows whose ``like_probability`` is in [0, 1]."""
    return scores.filter("like_probability >= 0 AND like_probability <= 1")


def compute_outcome_counts(
    scores: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Count true and false positives and negatives per group, and add the liked class's ``f1``."""
    return (
        filter_valid_scores(scores)
        .groupBy(*group_columns)
        .agg(
            F.expr(f"count_if(liked = 1 AND {PREDICTED_LIKED_SQL}) AS tp"),
            F.expr(f"count_if(liked = 0 AND {PREDICTED_LIKED_SQL}) AS fp"),
            F.expr(f"count_if(liked = 1 AND NOT {PREDICTED_LIKED_SQL}) AS fn"),
            F.expr(f"count_if(liked = 0 AND NOT {PREDICTED_LIKED_SQL}) AS tn"),
        )
        .selectExpr("*", f"{f1_sql()} AS f1")
    )


def confusion_matrix(scores: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return the four cells of each group's confusion matrix, including zero counts."""
    return compute_outcome_counts(scores, group_columns).selectExpr(
        *group_columns,
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (liked, predicted_liked, tracks)",
    )


def per_class_report(scores: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Report per-class precision, recall, F1 and support, macro and weighted averages, and accuracy."""

    def class_metrics_sql(tp: str, fp: str, fn: str) -> str:
        return f"""struct(
            {safe_divide_sql(tp, f"{tp} + {fp}")} AS precision_score,
            {safe_divide_sql(tp, f"{tp} + {fn}")} AS recall_score,
            {f1_sql(tp)} AS f1, {tp} + {fn} AS support)"""

    def report_row_sql(name: str, template: str, support: str) -> str:
        metric_exprs = (
            template.format(m) for m in ("precision_score", "recall_score", "f1")
        )
        return f"'{name}', {', '.join(metric_exprs)}, {support}"

    rows = (
        report_row_sql("Not Liked", "neg.{0}", "neg.support"),
        report_row_sql("Liked", "pos.{0}", "pos.support"),
        "'accuracy', NULL, NULL, try_divide(tp + tn, total), total",
        report_row_sql("macro avg", "(neg.{0} + pos.{0}) / 2", "total"),
        report_row_sql(
            "weighted avg",
            "try_divide(neg.{0} * neg.support + pos.{0} * pos.support, total)",
            "total",
        ),
    )
    return (
        compute_outcome_counts(scores, group_columns)
        .selectExpr(
            "*",
            f"{class_metrics_sql('tn', 'fn', 'fp')} AS neg",
            f"{class_metrics_sql('tp', 'fp', 'fn')} AS pos",
            "tp + fp + fn + tn AS total",
        )
        .selectExpr(
            *group_columns,
            f"stack({len(rows)}, {', '.join(rows)})"
            " AS (row_name, precision_score, recall_score, f1, support)",
        )
    )


def with_f1_stats(folds: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Add the group's mean and population standard deviation of ``f1`` to each fold's row."""
    group_window = Window.partitionBy(*group_columns)
    return folds.withColumns(
        {
            "mean_f1": F.avg("f1").over(group_window),
            "std_f1": F.stddev_pop("f1").over(group_window),
        }
    )


def summarize_folds(scores: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return the size and F1 of each ``fold_no``, with the group's F1 mean and standard deviation."""
    fold_counts = compute_outcome_counts(scores, [*group_columns, "fold_no"])
    fold_metrics = fold_counts.selectExpr(
        *group_columns, "fold_no", "tp + fp + fn + tn AS tracks", "f1"
    )
    return with_f1_stats(fold_metrics, group_columns)


def best_model() -> Column:
    """Return an aggregate that selects the ``model_name`` with the highest ``f1``; ties go to GBT."""
    return F.expr(
        f"""
        max_by(model_name, struct(f1, model_name = '{GBT_MODEL}'))
            FILTER (WHERE model_name IN ('{RANDOM_FOREST_MODEL}', '{GBT_MODEL}')) AS best_model"""
    )


def compare_models(metrics: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return each model's rounded ``f1`` and ``auc_roc`` as a struct, plus ``best_model``, per group."""

    def metrics_struct(model_name: str) -> Column:
        rounded_exprs = (
            f"round(max({metric}) FILTER (WHERE model_name = '{model_name}'), 4) AS {metric}"
            for metric in ("f1", "auc_roc")
        )
        return F.expr(f"struct({', '.join(rounded_exprs)}) AS {model_name}")

    return metrics.groupBy(*group_columns).agg(
        *map(metrics_struct, MODEL_NAMES), best_model()
    )


def sweep_decision_thresholds(
    scores: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute precision, recall and F1 at thresholds of 1% to 99%, flagging the lowest with the best F1."""
    # After rounding, only the nearest whole-percent threshold needs an explicit comparison.
    last_passed_sql = "nearest - int(like_probability <= nearest / 100d)"
    histogram = (
        filter_valid_scores(scores)
        .selectExpr("*", "int(like_probability * 100 + 0.5d) AS nearest")
        .groupBy(*group_columns, F.expr(last_passed_sql).alias("last_passed"))
        .agg(F.count("*").alias("tracks"), F.sum("liked").alias("liked_tracks"))
    )
    f1_window = Window.partitionBy(*group_columns).orderBy(F.desc("f1"), "cutoff_pct")
    return (
        histogram.selectExpr("*", "explode(sequence(1, 99)) AS cutoff_pct")
        .groupBy(*group_columns, "cutoff_pct")
        .agg(
            F.expr("sum(if(cutoff_pct <= last_passed, tracks, 0)) AS passed"),
            F.expr(
                "sum(if(cutoff_pct <= last_passed, liked_tracks, 0)) AS true_positives"
            ),
            F.expr("sum(liked_tracks) AS liked_tracks"),
        )
        .selectExpr(
            "* EXCEPT (liked_tracks)",
            f"{safe_divide_sql('true_positives', 'passed')} AS precision_score",
            f"{safe_divide_sql('true_positives', 'liked_tracks')} AS recall_score",
            f"{safe_divide_sql('2 * true_positives', 'passed + liked_tracks')} AS f1",
        )
        .withColumn("best_cutoff", F.row_number().over(f1_window) == 1)
    )


def calibration(scores: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compare mean predicted probability with the observed like rate in ten equal-width bins."""
    bin_sql = (
        f"least(int(like_probability * {_CALIBRATION_BINS}), {_CALIBRATION_BINS - 1})"
    )
    return (
        filter_valid_scores(scores)
        .groupBy(*group_columns, F.expr(bin_sql).alias("bin_no"))
        .agg(
            F.count("*").alias("tracks"),
            F.sum("liked").alias("liked_tracks"),
            F.avg("like_probability").alias("mean_probability"),
            F.avg("liked").alias("like_rate"),
            F.expr("avg(pow(like_probability - liked, 2)) AS mean_squared_error"),
        )
    )
