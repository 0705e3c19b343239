"""Reproducible train/test splits and cross-validation folds.

Each track has a deterministic shuffle key: a seeded hash of its id, followed by the id itself. An
exact split needs only the cut points of each class in key order. These are found by counting hash
buckets, so the tracks are never sorted or shuffled, and assignment is a per-row comparison.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksieve.functions.songs import song_key
from tracksieve.rules import NUM_FOLDS, SEED, TEST_SIZE
from tracksieve.session import materialize

_HASH_DIGITS = 8
# Each counting pass extends the prefix by this many hex digits, splitting a bucket into 4,096.
_DIGITS_PER_PASS = 3
# A bucket with at most this many tracks has its keys collected instead of being split again.
_LISTED_ROWS = 5_000


class ClassCounts(NamedTuple):
    """Track counts per class, indexed by label."""

    not_liked: int
    liked: int

    def outside_fold(self, fold_no: int, folds: int) -> "ClassCounts":
        """Return the class counts that remain when fold ``fold_no`` of ``folds`` is held out."""
        class_bounds = (_fold_boundaries(size, folds) for size in self)
        return ClassCounts(
            *(
                bounds[-1] - (bounds[fold_no + 1] - bounds[fold_no])
                for bounds in class_bounds
            )
        )


class _HashBucket(NamedTuple):
    """The tracks of one class whose shuffle keys start with ``prefix``."""

    label: int
    prefix: str
    rows: int


class _Search(NamedTuple):
    """The state of a cut point search: the target's 0-based ``rank`` in the bucket ``within``."""

    within: _HashBucket
    rank: int

    def narrowed(self, buckets: Iterable[_HashBucket]) -> "_Search":
        rank = self.rank
        for bucket in buckets:
            if bucket.label == self.within.label and bucket.prefix.startswith(
                self.within.prefix
            ):
                if rank < bucket.rows:
                    return _Search(bucket, rank)
                rank -= bucket.rows
        raise RuntimeError("the tracks changed while they were being split")


def _hash_sql(seed: int) -> str:
    return (
        f"substring(md5(concat('{seed}:', coalesce(track_id, ''))), 1, {_HASH_DIGITS})"
    )


def _with_shuffle_key(tracks: DataFrame, seed: int) -> DataFrame:
    return tracks.selectExpr(
        "*", f"concat({_hash_sql(seed)}, coalesce(track_id, '')) AS _place"
    )


def _train_fraction(test_size: float) -> Fraction:
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")
    return 1 - Fraction(str(test_size))


def _fold_boundaries(size: int, folds: int) -> list[int]:
    """Return the start rank of each fold of a class, followed by the end rank of the last fold."""
    return [size * fold_no // folds for fold_no in range(folds + 1)]


def _count_hash_buckets(keyed: DataFrame, prefix_len: int | None) -> list[_HashBucket]:
    """Count tracks per class and key prefix (the full key if ``prefix_len`` is None), in order."""
    prefix = F.substring("_place", 1, prefix_len) if prefix_len else F.col("_place")
    return sorted(
        _HashBucket(*row) for row in keyed.groupBy("liked", prefix).count().collect()
    )


def _find_cut_points(
    tracks: DataFrame, seed: int, get_cut_ranks: Callable[[int], list[int]]
) -> tuple[ClassCounts, dict[int, list[str]]]:
    """Return the class sizes and, per class, the shuffle keys at ``get_cut_ranks(class size)``."""
    keyed = _with_shuffle_key(tracks, seed).select("liked", "_place")
    prefix_len = _DIGITS_PER_PASS
    buckets = _count_hash_buckets(keyed, prefix_len)
    class_sizes = Counter()
    for bucket in buckets:
        class_sizes[bucket.label] += bucket.rows
    searches = [
        _Search(_HashBucket(label, "", size), rank).narrowed(buckets)
        for label, size in class_sizes.items()
        for rank in get_cut_ranks(size)
    ]
    while searches and prefix_len:
        prefixes = sorted({search.within.prefix for search in searches})
        keyed = keyed.filter(F.substring("_place", 1, prefix_len).isin(prefixes))
        if prefix_len < _HASH_DIGITS and any(
            search.within.rows > _LISTED_ROWS for search in searches
        ):
            keyed = materialize(keyed)
            prefix_len = min(prefix_len + _DIGITS_PER_PASS, _HASH_DIGITS)
        else:
            prefix_len = None
        buckets = _count_hash_buckets(keyed, prefix_len)
        searches = [search.narrowed(buckets) for search in searches]
    cut_points = {
        label: [
            search.within.prefix for search in searches if search.within.label == label
        ]
        for label in class_sizes
    }
    return ClassCounts(class_sizes[0], class_sizes[1]), cut_points


def _at_or_after_cut_sql(cut_points: dict[int, list[str]], index: int) -> str:
    """Build a SQL predicate for tracks at or after their class's cut point at ``index``."""
    # Shuffle keys contain an id, which may be any text; hex literals avoid the need for escaping.
    when_clauses = [
        f"WHEN {label} THEN string(X'{keys[index].encode().hex()}')"
        for label, keys in cut_points.items()
    ]
    return (
        f"_place >= CASE liked {' '.join(when_clauses)} END"
        if when_clauses
        else "false"
    )


def _fold_sql(cut_points: dict[int, list[str]], folds: int) -> str:
    return " + ".join(
        [
            "0",
            *(
                f"int({_at_or_after_cut_sql(cut_points, index)})"
                for index in range(folds - 1)
            ),
        ]
    )


@dataclass(frozen=True)
class Split:
    """Tracks with ``split_name`` and, for train tracks, ``fold_no``."""

    tracks: DataFrame
    train_rows: ClassCounts

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.tracks.filter("split_name = 'train'")

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return self.tracks.filter("split_name = 'test'")


def split_stratified(
    tracks: DataFrame, test_size: float = TEST_SIZE, folds: int = 1, seed: int = SEED
) -> Split:
    """Hold out exactly ``test_size`` of each class, rounded up, and assign the rest to folds.

    Within a class, fold sizes differ by at most one. A null id is treated as an empty string.
    """
    train_fraction = _train_fraction(test_size)

    def get_fold_ends(size: int) -> list[int]:
        return _fold_boundaries(math.floor(size * train_fraction), folds)[1:]

    class_sizes, cut_points = _find_cut_points(tracks, seed, get_fold_ends)
    is_test = _at_or_after_cut_sql(cut_points, folds - 1)
    assigned = _with_shuffle_key(tracks, seed).selectExpr(
        "* EXCEPT (_place)",
        f"if({is_test}, 'test', 'train') AS split_name",
        f"if({is_test}, NULL, {_fold_sql(cut_points, folds)}) AS fold_no",
    )
    return Split(
        assigned,
        ClassCounts(*(math.floor(size * train_fraction) for size in class_sizes)),
    )


def assign_stratified_folds(
    tracks: DataFrame, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``fold_no`` to all tracks; within a class, fold sizes differ by at most one."""
    _, cut_points = _find_cut_points(
        tracks, seed, lambda size: _fold_boundaries(size, folds)[1:-1]
    )
    fold_no = F.expr(_fold_sql(cut_points, folds))
    return _with_shuffle_key(tracks, seed).withColumn("fold_no", fold_no).drop("_place")


def split_by_hash(
    tracks: DataFrame, test_size: float = TEST_SIZE, seed: int = SEED
) -> DataFrame:
    """Add ``draw`` and ``split_name`` from the id hash alone, so a track's split never changes."""
    test_threshold = math.ceil(_train_fraction(test_size) * 16**_HASH_DIGITS)
    return tracks.selectExpr(
        "*", f"bigint(conv({_hash_sql(seed)}, 16, 10)) AS draw"
    ).selectExpr("*", f"if(draw < {test_threshold}, 'train', 'test') AS split_name")


def find_leaked_songs(split: Split) -> DataFrame:
    """Find songs with releases in both the training and the test set.

    The split is by track id, so a model may be tested on a song it was trained on. This leakage
    inflates its metrics when the releases share a label, and lowers them when they don't.
    """
    key_cols = song_key()
    return (
        split.tracks.withColumns(key_cols)
        .groupBy(*key_cols)
        .agg(
            F.expr("count_if(split_name = 'train') AS train_releases"),
            F.expr("count_if(split_name = 'test') AS test_releases"),
            F.expr("min(liked) = max(liked) AS labels_agree"),
        )
        .filter("train_releases > 0 AND test_releases > 0")
    )


def count_classes(tracks: DataFrame) -> ClassCounts:
    """Count the tracks of each label."""
    return ClassCounts(
        *tracks.selectExpr("count_if(liked = 0)", "count_if(liked = 1)").first()
    )


def build_class_weight_table(
    tracks: DataFrame, test_size: float = TEST_SIZE
) -> DataFrame:
    """Return each label's train row count and its random forest and boosting class weights."""
    train_fraction = _train_fraction(test_size)
    train_rows_sql = ", ".join(
        f"count_if(liked = {label}) * {train_fraction.numerator} DIV {train_fraction.denominator}"
        for label in (0, 1)
    )
    return (
        tracks.selectExpr(f"array({train_rows_sql}) AS sizes")
        .selectExpr("sizes", "posexplode(sizes) AS (liked, train_rows)")
        .selectExpr(
            "liked",
            "train_rows",
            "try_divide(sizes[0] + sizes[1], 2 * train_rows) AS balanced_weight",
            "if(liked = 0, 1d, try_divide(sizes[0], sizes[1])) AS boost_weight",
        )
    )
