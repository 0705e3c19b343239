"""Grouping key that identifies different track IDs as releases of the same song."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def song_key() -> dict[str, Column]:
    """Return the trimmed, lowercased track name and artists, treating null artists as empty."""
    return {
        "song": F.expr("lower(trim(track_name))"),
        "credit": F.expr("lower(trim(coalesce(artists, '')))"),
    }
