"""Tests for exact stratified splits and folds, checked against a per-class sort."""

import hashlib
from collections import Counter

import pytest

from tests.helpers import get_physical_plan, sql_frame
from tracksieve.operators import splitting
from tracksieve.queries.features import stratified_folds
from tracksieve.queries.features_sql import STRATIFIED_SPLIT
from tracksieve.session import create_small_dataframe
from tracksieve.sources.tables import read_features


def digest(track_id: str | None, seed: int = 42) -> str:
    return hashlib.md5(f"{seed}:{track_id or ''}".encode()).hexdigest()[:8]


def reference_train_ids(rows, train_percent: int = 80, seed: int = 42) -> set:
    train_ids = set()
    for label in (0, 1):
        ids = [track_id for track_id, liked in rows if liked == label]
        ids.sort(key=lambda track_id: (digest(track_id, seed), track_id or ""))
        train_ids |= set(ids[: len(ids) * train_percent // 100])
    return train_ids


def get_train_ids(spark, rows, **options) -> set:
    tracks = create_small_dataframe(spark, rows, "track_id string, liked int")
    return {
        row.track_id
        for row in splitting.split_stratified(tracks, **options).train.collect()
    }


def test_split_with_custom_test_size_and_seed(spark):
    rows = [(None, 1), *((f"t{n}", int(n % 7 == 0)) for n in range(300))]
    assert get_train_ids(spark, rows, test_size=0.3, seed=7) == reference_train_ids(
        rows, 70, 7
    )


def test_split_refines_oversized_bins_and_handles_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(splitting, "_LISTED_ROWS", 0)
    id_by_digest = {}
    colliding_id = next(
        n for n in map(str, range(10**6)) if id_by_digest.setdefault(digest(n), n) != n
    )
    rows = [
        (colliding_id, 1),
        (id_by_digest[digest(colliding_id)], 1),
        *((f"t{n}", 0) for n in range(9_000)),
    ]
    assert get_train_ids(spark, rows) == reference_train_ids(rows)


@pytest.mark.parametrize("test_size", [0, 1, -0.2])
def test_rejects_invalid_test_size(spark, odd, test_size):
    with pytest.raises(ValueError, match="test_size"):
        splitting.split_stratified(read_features(spark, odd), test_size)


def test_folds_distribute_each_training_class_evenly(spark, odd):
    folds = stratified_folds(spark, odd).toPandas()
    train = sql_frame(odd, STRATIFIED_SPLIT).query("split_name == 'train'")
    assert sorted(folds.track_id) == sorted(train.track_id)
    for _, class_rows in folds.groupby("liked"):
        fold_sizes = Counter(class_rows.fold_no)
        assert sorted(fold_sizes) == [0, 1, 2, 3, 4]
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
    folds_by_id = folds.sort_values("track_id").fold_no
    assert (folds_by_id.diff() == 0).mean() < 0.35


def test_derived_class_counts_outside_fold_match_actual_counts(spark, odd):
    split = splitting.split_stratified(read_features(spark, odd), folds=7)
    assignments = split.train.select("liked", "fold_no").collect()
    for fold_no in range(7):
        class_counts = Counter(
            row.liked for row in assignments if row.fold_no != fold_no
        )
        assert split.train_rows.outside_fold(fold_no, 7) == (
            class_counts[0],
            class_counts[1],
        )


def test_folds_are_independent_of_row_order(spark, odd):
    tracks = read_features(spark, odd).select("track_id", "liked")
    reordered = tracks.orderBy(tracks.track_id.desc())
    assert set(splitting.assign_stratified_folds(tracks).collect()) == set(
        splitting.assign_stratified_folds(reordered).collect()
    )


def test_fewer_tracks_than_folds(spark):
    tracks = create_small_dataframe(
        spark, [("a", 0), ("b", 0), ("c", 0)], "track_id string, liked int"
    )
    assert (
        len(
            {row.fold_no for row in splitting.assign_stratified_folds(tracks).collect()}
        )
        == 3
    )


def test_no_folds_for_empty_train_set(spark, single, empty):
    assert stratified_folds(spark, single).isEmpty()
    assert stratified_folds(spark, empty).isEmpty()


def test_fold_assignment_does_not_shuffle(spark, odd):
    assert "Exchange" not in get_physical_plan(stratified_folds(spark, odd))
