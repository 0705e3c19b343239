"""Feature engineering for tracks: the label, ranking signal and derived features."""

from pyspark.sql import DataFrame

from tracksieve.functions.sql_text import double
from tracksieve.rules import (
    ENGAGEMENT_WEIGHTS,
    LIKED_POPULARITY_THRESHOLD,
    MAX_POPULARITY,
    TEMPO_BUCKET_EDGES,
)


def add_engineered_features(tracks: DataFrame) -> DataFrame:
    """Add the label and derived features to typed tracks, using only row-level expressions.

    The new columns are ``liked``, ``popularity_norm``, ``energy_dance_interaction``,
    ``tempo_bucket`` (0 slow, 1 medium, 2 fast) and ``engagement_score``.
    """
    tempo_bucket_sql = " + ".join(
        f"double(tempo >= {edge})" for edge in TEMPO_BUCKET_EDGES
    )
    engagement_sql = " + ".join(
        f"{name} * {double(weight)}" for name, weight in ENGAGEMENT_WEIGHTS.items()
    )
    return tracks.selectExpr(
        "*",
        f"int(popularity > {LIKED_POPULARITY_THRESHOLD}) AS liked",
        f"popularity / {MAX_POPULARITY} AS popularity_norm",
        "energy * danceability AS energy_dance_interaction",
        f"{tempo_bucket_sql} AS tempo_bucket",
    ).selectExpr("*", f"{engagement_sql} AS engagement_score")
