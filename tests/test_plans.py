"""Tests for the physical plan properties that determine query performance at scale."""

import re

import pytest

from tests.helpers import get_physical_plan
from tracksieve.operators import groups
from tracksieve.operators.cleaning import get_rejected_rows
from tracksieve.queries import analysis, evaluation, features, ranking
from tracksieve.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("many_tasks")


def scanned_columns(plan: str) -> set[str]:
    [columns] = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return set(re.findall(r"(\w+)#", columns))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (features.stable_hash_split, 0),
        (features.stratified_split, 0),
        (features.pca_project, 0),
        (features.engineer_features, 1),
        (analysis.artist_profile, 1),
        (evaluation.class_report, 1),
    ],
)
def test_at_most_one_shuffle_preceded_by_partial_aggregation(
    spark, odd, query, shuffles
):
    plan = get_physical_plan(query(spark, odd))
    assert (
        plan.count("Exchange ")
        == len(re.findall(r"Exchange .*\n.*partial_", plan))
        == shuffles
    )
    assert plan.count("FileScan") == 1
    assert "Python" not in plan


def test_reports_prune_unused_columns(spark, odd):
    required_columns = {"run_date", "model_name", "liked", "like_probability"}
    assert (
        scanned_columns(get_physical_plan(evaluation.confusion_counts(spark, odd)))
        == required_columns
    )
    assert scanned_columns(get_physical_plan(features.class_weights(spark, odd))) == {
        "liked"
    }
    unused_columns = {"artists", "track_genre"}
    assert not unused_columns & scanned_columns(
        get_physical_plan(features.scaler_stats(spark, odd))
    )


def test_candidate_filter_is_pushed_down(spark, odd):
    plan = get_physical_plan(ranking.top_tracks_per_genre(spark, odd))
    [pushed_filters] = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    assert "EqualTo(model_name,gbt)" in pushed_filters
    assert "GreaterThan(like_probability,0.5)" in pushed_filters


@pytest.mark.parametrize("query", [evaluation.roc_points, evaluation.roc_corner_points])
def test_roc_points_use_two_shuffles_and_one_window_sort(spark, odd, query):
    roc_df = query(spark, odd)
    roc_df.collect()
    plan = get_physical_plan(roc_df).partition("== Initial Plan ==")[0]
    shuffle_inputs = re.findall(r"- Exchange .*\n(.*)", plan)
    assert (
        sum("score#" in node and "max_by" not in node for node in shuffle_inputs) == 2
    )
    assert len(re.findall(r"Sort \[.*score#\d+ DESC", plan)) == 1
    assert plan.count("FileScan") == 1 and "rangepartitioning" not in plan


def test_rejected_rows_need_one_extra_scan_when_duplicates_exceed_broadcast_limit(
    spark, odd, monkeypatch
):
    monkeypatch.setattr(groups, "BROADCAST_BYTES", 0)
    plan = get_physical_plan(get_rejected_rows(read_table(spark, odd, "raw_tracks")))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning") == 2


def test_hypothesis_tests_run_at_most_five_jobs(spark, odd):
    sc = spark.sparkContext
    sc.setJobGroup("hypothesis-tests", "")
    try:
        analysis.hypothesis_tests(spark, odd).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("hypothesis-tests")) <= 5
