"""Paired bootstrap of the F1 difference between the two models.

A track affects the difference only through its label and the two predictions. Resampling the
tracks is therefore equivalent to a multinomial draw over those few combinations, so Spark
counts them once and the resampling cost is independent of the number of tracks.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksieve.operators.evaluation import PREDICTED_LIKED_SQL, filter_valid_scores
from tracksieve.rules import GBT_MODEL, RANDOM_FOREST_MODEL, MODEL_NAMES, SEED

DEFAULT_RESAMPLES = 10_000

# Outcomes are encoded as 2 * label + prediction: tn, fp, fn, tp.
_NUM_OUTCOMES = 4
_INTERVAL_PERCENTILES = (2.5, 97.5)


def _f1_diff_with_interval(counts_column: str, num_resamples: int, seed: int) -> Column:
    """Compute the F1 difference and its confidence interval from GBT-by-forest outcome counts."""

    def f1(outcomes: np.ndarray) -> np.ndarray:
        _, fp, fn, tp = outcomes.T
        return 2 * tp / np.maximum(2 * tp + fp + fn, 1)

    def f1_diffs(counts: np.ndarray) -> np.ndarray:
        contingency_tables = counts.reshape(-1, _NUM_OUTCOMES, _NUM_OUTCOMES)
        return f1(contingency_tables.sum(axis=2)) - f1(contingency_tables.sum(axis=1))

    def summarize(counts: np.ndarray) -> list[float]:
        total = counts.sum()
        samples = np.random.default_rng(seed).multinomial(
            total, counts / total, num_resamples
        )
        return [
            *f1_diffs(counts),
            *np.percentile(f1_diffs(samples), _INTERVAL_PERCENTILES),
        ]

    @F.arrow_udf("array<double>")
    def resample(group_counts: pa.Array) -> pa.Array:
        summaries = [summarize(np.array(counts)) for counts in group_counts.to_pylist()]
        return pa.array(summaries, pa.list_(pa.float64()))

    return resample(counts_column)


def bootstrap_f1_difference(
    scores: DataFrame,
    group_columns: Sequence[str],
    num_resamples: int = DEFAULT_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Return GBT F1 minus random forest F1 on tracks scored by both, with a 95% confidence interval."""
    outcome_sql = f"max(2 * liked + int({PREDICTED_LIKED_SQL}))"
    cell_counts_sql = ", ".join(
        f"count_if(cell = {cell})" for cell in range(_NUM_OUTCOMES**2)
    )
    return (
        filter_valid_scores(scores)
        .filter(F.col("model_name").isin(*MODEL_NAMES))
        .groupBy(*group_columns, "track_id")
        .agg(
            F.expr(
                f"""{outcome_sql} FILTER (WHERE model_name = '{GBT_MODEL}') * {_NUM_OUTCOMES}
                       + {outcome_sql} FILTER (WHERE model_name = '{RANDOM_FOREST_MODEL}') AS cell"""
            )
        )
        .filter("cell IS NOT NULL")
        .groupBy(*group_columns)
        .agg(F.count("*").alias("tracks"), F.expr(f"array({cell_counts_sql}) AS cells"))
        .withColumn("lead", _f1_diff_with_interval("cells", num_resamples, seed))
        .selectExpr(
            *group_columns,
            "tracks",
            "lead[0] AS f1_lead",
            "lead[1] AS lead_low",
            "lead[2] AS lead_high",
        )
    )
