"""Check queries against hand-computed results on small inputs. All tracks are synthetic."""

import hashlib
import math
import random
from datetime import date, datetime

import pytest

from tests import odd_tables
from tracksieve.queries import analysis, evaluation, features, ranking
from tracksieve.schema import SCALED_FEATURES

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (3, 4, 5))


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables and return the selected columns as sorted tuples."""

    def run_query(query, columns, **tables):
        for name, rows in tables.items():
            odd_tables.write_table(tmp_path, name, rows)
        result_df = query(spark, str(tmp_path)).select(columns.split())
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in result_df.orderBy(columns.split()).collect()
        ]

    return run_query


def score(track_id, liked, probability, engagement=0.5, **overrides):
    return {
        "track_id": track_id,
        "run_date": MONDAY,
        "model_name": "gbt",
        "liked": liked,
        "like_probability": probability,
        "engagement_score": engagement,
        "track_name": track_id,
    } | overrides


def listings(*row_overrides):
    rng = random.Random(0)
    return [
        odd_tables.make_track(rng, row_id=n, **overrides)
        for n, overrides in enumerate(row_overrides)
    ]


def make_feed_row(update_id, track_id, day, **overrides):
    timestamps = {
        "fetched_at": datetime(2025, 3, day),
        "arrived_at": datetime(2025, 4, 30 - update_id),
    }
    rng = random.Random(update_id)
    return odd_tables.make_track(
        rng, update_id=update_id, track_id=track_id, **timestamps, **overrides
    )


def make_handoff_row(track_id, liked, **overrides):
    defaults = dict.fromkeys([*SCALED_FEATURES, "engagement_score"], 0.0)
    return (
        defaults
        | {"track_id": track_id, "liked": liked, "track_name": track_id}
        | overrides
    )


def make_ids_in_split_order(prefix):
    """Return ten IDs for one class, ordered so that the first eight fall in the training split."""
    ids = (f"{prefix}{n}" for n in range(10))
    return sorted(
        ids, key=lambda track_id: hashlib.md5(f"42:{track_id}".encode()).hexdigest()
    )


SCORES = [
    score("a", 1, 1.0, 0.2),
    score("b", 1, 0.57, 0.4),
    score("c", 0, 0.57, 0.6),
    score("d", 1, 0.5, 0.8),
    score("e", 0, 0.05, 1.0),
    score("failed", 1, None),
    score("impossible", 0, 1.5),
]


def test_roc_points_merge_ties(run):
    columns = "point_no threshold true_positives false_positives tpr fpr"
    assert run(evaluation.roc_points, columns, holdout_scores=SCORES) == [
        (0, None, 0, 0, 0, 0),
        (1, 1.0, 1, 0, 0.333333333, 0),
        (2, 0.57, 2, 1, 0.666666667, 0.5),
        (3, 0.5, 3, 1, 1, 0.5),
        (4, 0.05, 3, 2, 1, 1),
    ]


def test_roc_corner_points_drop_intermediate_points(run):
    scores = [
        score(f"t{n}", int(liked), 0.9 - n / 10) for n, liked in enumerate("11110001")
    ]
    actual = run(
        evaluation.roc_corner_points, "point_no true_positives", holdout_scores=scores
    )
    assert actual == [(0, 0), (1, 1), (4, 4), (7, 4), (8, 5)]


def test_threshold_sweep_uses_strict_cutoffs_and_breaks_ties_by_lowest_cutoff(run):
    columns = (
        "cutoff_pct passed true_positives precision_score recall_score f1 best_cutoff"
    )
    rows = run(evaluation.decision_threshold_sweep, columns, holdout_scores=SCORES)
    assert [rows[cutoff - 1] for cutoff in (4, 5, 49, 50, 57)] == [
        (4, 5, 3, 0.6, 1, 0.75, False),
        (5, 4, 3, 0.75, 1, 0.857142857, True),
        (49, 4, 3, 0.75, 1, 0.857142857, False),
        (50, 3, 2, 0.666666667, 0.666666667, 0.666666667, False),
        (57, 1, 1, 1, 0.333333333, 0.5, False),
    ]


def test_calibration_assigns_probability_one_to_last_bin(run):
    columns = "bin_no tracks liked_tracks mean_probability like_rate mean_squared_error"
    assert run(evaluation.probability_calibration, columns, holdout_scores=SCORES) == [
        (0, 1, 0, 0.05, 0, 0.0025),
        (5, 3, 2, 0.546666667, 0.666666667, 0.253266667),
        (9, 1, 1, 1, 1, 0),
    ]


def test_ranking_strategies_select_different_tracks(run):
    high_engagement_scores = [score(f"x{n}", 0, 0.1, 0.9) for n in range(9)]
    columns = "top_k strategy listed hits precision_score mean_engagement"
    assert run(
        ranking.ranking_precision,
        columns,
        holdout_scores=SCORES + high_engagement_scores,
    )[:4] == [
        (10, "engagement_only", 10, 0, 0, 0.91),
        (10, "filter_then_rank", 3, 2, 0.666666667, 0.4),
        (10, "probability_only", 10, 3, 0.3, 0.74),
        (100, "engagement_only", 14, 3, 0.214285714, 0.792857143),
    ]


def test_churn_skips_runs_without_candidates(run):
    later_scores = [
        score("a", 1, 0.2, run_date=TUESDAY),
        score("a", 1, 0.9, 0.7, run_date=WEDNESDAY),
    ]
    later_scores += [score("e", 0, 0.9, 0.7, run_date=WEDNESDAY)]
    columns = "track_id run_date previous_run_date rank_no previous_rank_no status"
    assert run(
        ranking.recommendation_churn, columns, holdout_scores=SCORES + later_scores
    ) == [
        ("a", WEDNESDAY, MONDAY, 1, 3, "stayed"),
        ("b", WEDNESDAY, MONDAY, None, 2, "left"),
        ("c", WEDNESDAY, MONDAY, None, 1, "left"),
        ("e", WEDNESDAY, MONDAY, 2, None, "entered"),
    ]


def test_song_deduplication_keeps_top_ranked_release(run):
    scores = [
        score("a", 1, 0.9, 0.7, track_name="Café", artists=None),
        score("b", 1, 0.9, 0.9, track_name=" CAFÉ ", artists=""),
        score("c", 1, 0.9, 0.8, track_name="Café", artists="Bo"),
        score("d", 1, 0.9, 0.6, track_name="Cafe\N{COMBINING ACUTE ACCENT}"),
        score("e", 1, 0.5, 1.0, track_name="Café"),
    ]
    actual = run(
        ranking.top_distinct_songs, "rank_no track_id releases", holdout_scores=scores
    )
    assert actual == [(1, "b", 2), (2, "c", 1), (3, "d", 1)]


def test_missed_hits_are_gbt_false_negatives(run):
    extra_scores = [
        score("f", 1, 0.1, 0.9),
        score("g", 1, 0.1, 1.0, model_name="random_forest"),
    ]
    actual = run(
        ranking.missed_hits, "rank_no track_id", holdout_scores=SCORES + extra_scores
    )
    assert actual == [(1, "f"), (2, "d")]


def test_filtering_and_ranking_each_shift_genre_distribution(run):
    dub_scores = [
        score(f"d{n}", 0, 0.9 if n < 40 else 0.1, 0.9, track_genre="dub")
        for n in range(240)
    ]
    pop_scores = [score(f"p{n}", 0, 0.9, 0.1, track_genre="pop") for n in range(160)]
    columns = "track_genre scored_share candidate_share listed_share"
    assert run(
        ranking.genre_exposure, columns, holdout_scores=dub_scores + pop_scores
    ) == [
        ("dub", 0.6, 0.2, 0.4),
        ("pop", 0.4, 0.8, 0.6),
    ]


def test_effect_sizes_are_scaled_by_overall_stddev(run):
    values = [
        ("61", "0.8", "0.1"),
        ("90", "0.9", "0.9"),
        ("60", "0.1", "0.3"),
        ("5", "0.2", "0.9"),
    ]
    raw_rows = listings(
        *(dict(zip(("popularity", "energy", "valence"), row)) for row in values)
    )
    columns = "feature liked_mean not_liked_mean difference effect_size direction"
    actual = {
        row[0]: row[1:]
        for row in run(analysis.feature_effect_sizes, columns, raw_tracks=raw_rows)
    }
    assert actual["energy"] == (
        0.85,
        0.15,
        0.7,
        round(0.7 / math.sqrt(0.5 / 3), 9),
        "positive",
    )
    assert actual["valence"] == (
        0.5,
        0.6,
        -0.1,
        round(-0.1 / math.sqrt(0.51 / 3), 9),
        "none",
    )
    assert actual["liveness"] == (0.1, 0.1, 0, None, "none")


def test_correlations(run):
    values = [(1.0, 3.0, 10), (2.0, 2.0, 30), (3.0, 1.0, 20)]
    rows = [
        make_handoff_row(
            f"t{energy}", 0, feat_energy=energy, feat_tempo=tempo, popularity=popularity
        )
        for energy, tempo, popularity in values
    ]
    columns = "variable_a variable_b correlation"
    actual = run(analysis.feature_correlations, columns, track_features=rows)
    assert len(actual) == 66
    assert [row for row in actual if row[2] is not None] == [
        ("energy", "popularity", 0.5),
        ("energy", "tempo", -1),
        ("popularity", "tempo", -0.5),
    ]


def test_predictor_strength_fits_genre_encoding_on_train_and_evaluates_on_test(run):
    positive_ids = make_ids_in_split_order("liked")
    negative_ids = make_ids_in_split_order("other")
    rows = [
        make_handoff_row(track_id, 1, track_genre="dub", feat_energy=-9.0)
        for track_id in positive_ids[:8]
    ]
    rows += [
        make_handoff_row(track_id, 0, track_genre=None) for track_id in negative_ids[:8]
    ]
    # Target-encoded genre values: dub is 1, null is 0, and the unseen genre is 0.5.
    test_rows = [(positive_ids[8], 1, None, 3.0), (positive_ids[9], 1, "new", 1.0)]
    test_rows += [(negative_ids[8], 0, "dub", 1.0), (negative_ids[9], 0, None, 0.0)]
    rows += [
        make_handoff_row(*row[:2], track_genre=row[2], feat_energy=row[3])
        for row in test_rows
    ]
    actual = run(
        analysis.predictor_strength, "predictor auc_roc strength", track_features=rows
    )
    assert [row for row in actual if row[1] != 0.5] == [
        ("energy", 0.875, 0.875),
        ("track_genre", 0.375, 0.625),
    ]


def test_detects_song_leakage_between_train_and_test(run):
    positive_ids = make_ids_in_split_order("liked")
    negative_ids = make_ids_in_split_order("other")
    names = {
        positive_ids[0]: "Same",
        positive_ids[1]: "SAME ",
        positive_ids[8]: "same",
        positive_ids[2]: "Flop",
    }
    names |= {
        negative_ids[9]: "flop",
        negative_ids[0]: "train only",
        negative_ids[1]: "train only",
    }
    rows = [
        make_handoff_row(
            track_id,
            int(track_id in positive_ids),
            track_name=names.get(track_id, track_id),
        )
        for track_id in positive_ids + negative_ids
    ]
    columns = "train_releases test_releases labels_agree"
    actual = run(features.songs_across_split, columns, track_features=rows)
    assert actual == [(1, 1, False), (2, 1, True)]


def test_genre_profile_counts_each_track_once_per_genre(run):
    fields = ("track_id", "popularity", "energy", "danceability", "tempo")
    track_a = dict(zip(fields, ("a", "80", "1", "0.6", "90")))
    track_b = dict(zip(fields, ("b", "60", "0", "0", "130")))
    raw_rows = listings(
        track_a | {"track_genre": "Dub"},
        {"track_id": "a", "track_genre": " dub "},
        {"track_id": "a", "track_genre": "pop", "tempo": "unknown"},
        track_b | {"track_genre": "dub"},
        {"track_id": "outlier", "track_genre": "ska", "tempo": "0"},
    )
    columns = "genre tracks liked_tracks mean_popularity mean_engagement medium_tracks fast_tracks"
    assert run(analysis.genre_profile, columns, raw_tracks=raw_rows) == [
        ("dub", 2, 1, 70, 0.55, 1, 1),
        ("pop", 1, 1, 80, 0.8, 1, 0),
    ]
