"""Synthetic tables where audio features predict ``liked``, giving models a signal to learn."""

import random
from pathlib import Path

from tests import odd_tables
from tracksieve.models.learners import Boosting, Forest, TrainingSettings
from tracksieve.schema import SCALED_FEATURES

# Small ensembles are sufficient for these tables.
SMALL_MODEL_SETTINGS = TrainingSettings(
    forest=Forest(trees=12, depth=4),
    boosting=Boosting(trees=6, depth=3, learning_rate=0.3),
)


def _generate_popularity(rng: random.Random, signal: float) -> int:
    return min(max(round(42 + 18 * signal + rng.gauss(0, 9)), 0), 100)


def track_features() -> list[dict]:
    """Generate rows where danceability drives ``liked`` and energy is correlated with it.

    The other features carry no signal.
    """
    rng = random.Random(6)
    rows = []
    for track_id in [*odd_tables.IDS, "", *(f"t{n}" for n in range(1_500))]:
        features = {name: rng.gauss(0, 1) for name in SCALED_FEATURES}
        signal = features["feat_danceability"]
        features |= {"feat_danceability": 3 * signal, "feat_liveness": 0.0}
        features["feat_energy"] += signal / 2
        popularity = _generate_popularity(rng, signal)
        rows.append(
            {
                "track_id": track_id,
                "liked": int(popularity > 60),
                "engagement_score": round(rng.random(), 2),
                "popularity": popularity,
                "track_name": rng.choice(odd_tables.NAMES),
                "artists": rng.choice(odd_tables.ARTISTS),
                "track_genre": rng.choice(odd_tables.GENRES),
                **features,
            }
        )
    return rows


def _make_raw_track(rng: random.Random, track_id: str | None) -> dict:
    signal = rng.gauss(0, 1)
    return odd_tables.make_track(
        rng,
        track_id=track_id,
        popularity=str(_generate_popularity(rng, signal)),
        danceability=f"{0.5 + 0.12 * signal:.3f}",
        energy=f"{0.5 + 0.1 * signal + rng.gauss(0, 0.03):.3f}",
    )


def raw_tracks() -> list[dict]:
    rng = random.Random(7)
    track_ids = [*odd_tables.IDS, None, *(f"t{n % 1_200}" for n in range(1_400))]
    rows = [_make_raw_track(rng, track_id) for track_id in track_ids]
    rows += [odd_tables.make_track(rng, tempo=value) for value in ("0", "NaN", None)]
    return [{"row_id": n, **row} for n, row in enumerate(rows)]


def track_updates() -> list[dict]:
    """Generate two updates each for 100 existing and 200 new tracks, plus 20 duplicate rows."""
    rng = random.Random(8)
    timestamps = {
        "fetched_at": odd_tables.FEED_START,
        "arrived_at": odd_tables.FEED_START,
    }
    rows = [
        {"update_id": n, **timestamps, **_make_raw_track(rng, f"t{1_100 + n % 300}")}
        for n in range(600)
    ]
    return rows + rows[-20:]


def write_all_tables(output_dir: Path) -> str:
    """Write the three tables to ``output_dir`` and return its path."""
    for generate_rows in (track_features, raw_tracks, track_updates):
        odd_tables.write_table(output_dir, generate_rows.__name__, generate_rows())
    return str(output_dir)
