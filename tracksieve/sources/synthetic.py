"""Synthetic raw catalog generator for running the jobs without real data."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tracksieve.rules import LIKED_POPULARITY_THRESHOLD, SEED
from tracksieve.schema import TRACK_FIELDS

DEFAULT_NUM_TRACKS = 50_000

# Genres (sampled uniformly) and number of artists in the synthetic catalog.
GENRES = (
    "pop",
    "rock",
    "hip-hop",
    "electronic",
    "jazz",
    "classical",
    "country",
    "r&b",
    "indie",
    "metal",
)
NUM_ARTISTS = 1_999


class _HashSampler:
    """Build SQL expressions for independent random variables by hashing the seed and row ``id``.

    Unlike ``rand()``, hashing is deterministic regardless of partitioning or task retries.
    """

    def __init__(self, seed: int) -> None:
        self._seed = seed
        self._streams = count()

    def uniform(self) -> str:
        bits = (
            f"shiftrightunsigned(xxhash64({self._seed}, {next(self._streams)}, id), 12)"
        )
        return f"(({bits} + 0.5d) / {2**52})"

    def below(self, upper_bound: int) -> str:
        return f"int({self.uniform()} * {upper_bound})"

    def normal(self, mean: float, stddev: float) -> str:
        standard_normal = (
            f"sqrt(-2 * ln({self.uniform()})) * cos(2 * pi() * {self.uniform()})"
        )
        return f"({mean}d + {stddev}d * {standard_normal})"

    def exponential(self, mean: float) -> str:
        return f"(-{mean}d * ln({self.uniform()}))"

    def beta(self, a: int, b: int) -> str:
        """Sample Beta(a, b) for integer shapes as the a-th smallest of a + b - 1 uniform draws."""
        return f"sort_array(array({', '.join(self.uniform() for _ in range(a + b - 1))}))[{a - 1}]"


def _clip_sql(expr: str, low: float = 0, high: float = 1) -> str:
    return f"least(greatest({expr}, {low}d), {high}d)"


def generate_synthetic_catalog(
    spark: SparkSession, num_tracks: int = DEFAULT_NUM_TRACKS, seed: int = SEED
) -> DataFrame:
    """Generate a raw catalog where popular tracks have slightly higher danceability and energy."""
    sampler = _HashSampler(seed)

    def boost_if_popular(expr: str, mean_boost: float) -> str:
        return _clip_sql(
            f"{expr} + if(popularity > {LIKED_POPULARITY_THRESHOLD}, {sampler.normal(mean_boost, 0.02)}, 0)"
        )

    return (
        spark.range(num_tracks)
        .selectExpr(
            "id", f"int({_clip_sql(sampler.normal(40, 22), 0, 100)}) AS popularity"
        )
        .selectExpr(
            "*",
            "format_string('track_%06d', id) AS track_id",
            "concat('Track ', id) AS track_name",
            f"concat('Artist ', 1 + {sampler.below(NUM_ARTISTS)}) AS artists",
            f"array{GENRES}[{sampler.below(len(GENRES))}] AS track_genre",
            f"{boost_if_popular(sampler.beta(5, 3), 0.08)} AS danceability",
            f"{boost_if_popular(sampler.beta(4, 3), 0.06)} AS energy",
            f"{_clip_sql(sampler.normal(-8, 5), -60, 0)} AS loudness",
            f"{_clip_sql(sampler.exponential(0.1))} AS speechiness",
            f"{sampler.beta(2, 4)} AS acousticness",
            f"{_clip_sql(sampler.exponential(0.15))} AS instrumentalness",
            f"{sampler.beta(2, 8)} AS liveness",
            f"{sampler.beta(4, 4)} AS valence",
            f"{_clip_sql(sampler.normal(120, 30), 40, 220)} AS tempo",
        )
        .selectExpr(
            "id AS row_id", *(f"string({name}) AS {name}" for name in TRACK_FIELDS)
        )
    )
