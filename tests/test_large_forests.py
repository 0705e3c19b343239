"""Check that large forests sort rows by feature locality and reused folds are assigned once."""

from dataclasses import replace

import numpy as np
import pytest

from tests.helpers import assert_same_table
from tests.learnable_tables import SMALL_MODEL_SETTINGS
from tracksieve.models import learners, like_model
from tracksieve.models.experiment import Experiment
from tracksieve.models.learners import Forest
from tracksieve.operators.components import Components
from tracksieve.session import create_small_dataframe
from tracksieve.sources.tables import read_features

SETTINGS = replace(SMALL_MODEL_SETTINGS, forest=Forest(trees=2, depth=2), folds=2)


@pytest.fixture(autouse=True)
def in_parts(monkeypatch):
    monkeypatch.setattr(
        Forest, "parts", lambda forest, _: [replace(forest, trees=1)] * 2
    )
    monkeypatch.setattr(learners, "TASK_ROWS", 1_000)


def capture_first_call_args(monkeypatch, target, attr_name, job):
    """Abort the job at its first call to the patched function and return that call's arguments."""

    def abort_with_args(*args):
        raise InterruptedError(args)

    monkeypatch.setattr(target, attr_name, abort_with_args)
    with pytest.raises(InterruptedError) as exc_info:
        job()
    return exc_info.value.args[0]


def test_grid_cell_z_orders_components_with_nonzero_variance(spark):
    components = Components(
        list("abc"), [0] * 3, np.eye(3).tolist(), [4.0, 1.0, 0.0], 5.0
    )
    rows = [
        (-1e300, -9.0, 1.0),
        (-9.0, 0.0, 0.0),
        (0.0, -9.0, 0.0),
        (np.inf, np.nan, -1.0),
    ]
    scores_df = create_small_dataframe(
        spark, rows, "pc1 double, pc2 double, pc3 double"
    )
    cells = [cell for (cell,) in scores_df.select(components.grid_cell()).collect()]
    assert cells == [0, 0b01000000, 0b10000000, 0b11111111]


def test_multi_part_forest_trains_on_all_rows_sorted_by_feature_locality(
    spark, learnable, monkeypatch
):
    experiment = Experiment.prepare(read_features(spark, learnable), SETTINGS)
    [train_df] = capture_first_call_args(
        monkeypatch, like_model, "materialize", lambda: experiment.fit(SETTINGS.forest)
    )
    points = np.array([row.features.toArray() for row in train_df.collect()])
    assert len(points) == sum(experiment.split.train_rows)
    shuffled = np.random.default_rng(0).permutation(points)
    assert (np.diff(points, axis=0) ** 2).sum() < 0.7 * (
        np.diff(shuffled, axis=0) ** 2
    ).sum()


def test_scores_are_independent_of_partitioning_and_row_order(spark, learnable):
    handoff_df = read_features(spark, learnable)
    baseline, repartitioned = (
        Experiment.prepare(df, SETTINGS)
        for df in (handoff_df, handoff_df.repartition(5))
    )
    assert_same_table(
        repartitioned.fit(SETTINGS.forest).score_in_any_order(repartitioned.split.test),
        baseline.fit(SETTINGS.forest).score(baseline.split.test),
    )
