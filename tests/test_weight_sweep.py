"""Tests for the engagement weight sweep, using synthetic tracks with hand-computed rankings."""

import pytest

from tracksieve.operators.weight_sweep import sweep_weights
from tracksieve.session import create_small_dataframe

SCHEMA = "track_id string, popularity int, energy double, danceability double"


def test_top_two_metrics_per_weight_combination(spark):
    # With the baseline weights, these tracks score 0.625, 0.75, 0.6 and 0.5625.
    rows = [
        (None, 100, 0.5, 0.0),
        ("a", 75, 1.0, 0.5),
        ("b", 70, 0.0, 1.0),
        ("B", 75, 0.25, 0.5),
    ]
    results = sweep_weights(
        create_small_dataframe(spark, rows, SCHEMA), step=25, count=2
    ).collect()
    metrics_by_weights = {row[:3]: row[3:] for row in results}
    assert len(metrics_by_weights) == 15
    assert (
        metrics_by_weights[50, 25, 25]
        == metrics_by_weights[0, 100, 0]
        == (2, 2, 87.5, 0.75, 0.25)
    )
    # "B" ties with "a" in both cases and wins the tie-break.
    assert metrics_by_weights[100, 0, 0] == (2, 1, 87.5, 0.375, 0.25)
    assert metrics_by_weights[0, 0, 100] == (2, 0, 72.5, 0.125, 0.75)


def test_rejects_step_that_skips_baseline_weights(spark):
    with pytest.raises(ValueError, match="do not reach"):
        sweep_weights(create_small_dataframe(spark, [], SCHEMA), step=10)
