"""Tests for the nearest-neighbor search over liked tracks, checked against brute force."""

import numpy as np
import pandas as pd
import pytest

from tests.helpers import assert_same_table, sql_frame
from tracksieve.functions import vectors
from tracksieve.operators.neighbors import SearchSettings, find_nearest_liked_tracks
from tracksieve.queries.ranking import similar_liked_tracks


def recall(neighbors: pd.DataFrame, tracks: pd.DataFrame) -> float:
    """Assert the result's invariants and return the fraction of rows that are true neighbors."""
    tracks = tracks.set_index("track_id")
    features = tracks.filter(like="feat_")
    liked = features[tracks.liked == 1]
    assert set(neighbors.track_id) == {
        track_id for track_id in tracks.index if set(liked.index) - {track_id}
    }
    assert list(neighbors.engagement_score) == list(
        tracks.engagement_score[neighbors.similar_track_id]
    )
    hits = 0
    for track_id, group in neighbors.sort_values("rank_no").groupby("track_id"):
        distances = np.linalg.norm(
            liked.to_numpy() - features.loc[track_id].to_numpy(), axis=1
        )
        exact_distances = pd.Series(distances, liked.index).drop(
            track_id, errors="ignore"
        )
        entries = list(zip(group.distance, group.similar_track_id))
        assert list(group.rank_no) == list(range(1, min(10, len(exact_distances)) + 1))
        assert entries == sorted(set(entries))
        assert np.allclose(
            group.distance, exact_distances[group.similar_track_id], rtol=1e-12, atol=0
        )
        hits += (
            group.distance <= np.sort(exact_distances)[len(group) - 1] * (1 + 1e-12)
        ).sum()
    return hits / len(neighbors)


def make_synthetic_tracks(features: np.ndarray, liked: np.ndarray) -> pd.DataFrame:
    tracks = pd.DataFrame(features).add_prefix("feat_")
    ids = [f"t{i}" for i in tracks.index]
    return tracks.assign(
        track_id=ids, liked=liked.astype(int), engagement_score=tracks.index / 7
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_similar_liked_tracks_has_high_recall(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    neighbors = similar_liked_tracks(spark, tables_dir).toPandas()
    assert (
        recall(neighbors, sql_frame(tables_dir, "SELECT * FROM track_features")) >= 0.97
    )


@pytest.mark.usefixtures("many_tasks")
def test_high_recall_with_duplicate_vectors_and_small_tiles(spark):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(1_500, 11))
    features[:500] = features[0]
    tracks = make_synthetic_tracks(features + 1e9, rng.random(1_500) < 0.5)
    neighbors = find_nearest_liked_tracks(
        spark.createDataFrame(tracks), SearchSettings(max_cells=12, tile_rows=50)
    )
    assert recall(neighbors.toPandas(), tracks) >= 0.97


@pytest.mark.parametrize("liked", [1, 11])
def test_search_is_exact_with_few_candidates(spark, liked):
    tracks = make_synthetic_tracks(
        np.arange(40.0).reshape(20, 2) ** 2, np.arange(20) < liked
    )
    assert (
        recall(
            find_nearest_liked_tracks(spark.createDataFrame(tracks)).toPandas(), tracks
        )
        == 1
    )


def test_returns_no_rows_without_liked_tracks(spark, empty):
    assert similar_liked_tracks(spark, empty).count() == 0


def test_results_are_independent_of_batching_and_sharding(spark):
    rng = np.random.default_rng(2)
    tracks = make_synthetic_tracks(rng.normal(size=(300, 4)), rng.random(300) < 0.5)
    baseline_df, sharded_df = (
        find_nearest_liked_tracks(
            spark.createDataFrame(tracks), SearchSettings(max_cells=6, **limits)
        )
        for limits in ({}, {"tile_rows": 6, "wave_rows": 150})
    )
    assert_same_table(sharded_df, baseline_df)


def test_tracks_are_not_shuffled_once_per_probed_cell(spark):
    def get_shuffle_write_bytes() -> int:
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    rng = np.random.default_rng(3)
    tracks = make_synthetic_tracks(
        rng.normal(size=(10_000, 11)), rng.random(10_000) < 0.2
    )
    bytes_before = get_shuffle_write_bytes()
    assert find_nearest_liked_tracks(
        spark.createDataFrame(tracks)
    ).toArrow().num_rows == 10 * len(tracks)
    assert 0 < get_shuffle_write_bytes() - bytes_before < 1_500 * len(tracks)


@pytest.mark.parametrize("outlier", [0, 1e12, 1e200])
def test_outlier_does_not_reduce_distance_precision(outlier):
    points = np.random.default_rng(4).normal(size=(200, 11))
    points[0] = outlier
    _, distances = vectors.nearest(points[1:], points, 5)
    exact_distances = np.hypot.reduce(points[1:, None] - points, axis=2)
    np.testing.assert_allclose(distances, np.sort(exact_distances)[:, :5], rtol=1e-12)
