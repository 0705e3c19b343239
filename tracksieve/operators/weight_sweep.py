"""Sensitivity of the top-N ranking to the engagement score weights."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksieve.functions.sql_text import double
from tracksieve.operators.groups import top_n_per_group
from tracksieve.rules import ENGAGEMENT_WEIGHTS, DEFAULT_TOP_N, MAX_POPULARITY
from tracksieve.session import materialize, create_small_dataframe

# Score weights for popularity, energy and danceability, in percent.
Weighting = tuple[int, int, int]

_SCORE_TERMS = ("popularity", "energy", "danceability")
_WEIGHT_PCT_COLUMNS = tuple(f"{term}_pct" for term in _SCORE_TERMS)
_CURRENT_WEIGHTING = tuple(
    round(100 * weight) for weight in ENGAGEMENT_WEIGHTS.values()
)
# The vertices and center of the weight simplex.
_ANCHOR_WEIGHTINGS = ((100, 0, 0), (0, 100, 0), (0, 0, 100), (34, 33, 33))


def _build_weight_grid(step: int) -> list[Weighting]:
    if step < 1 or any(percent % step for percent in _CURRENT_WEIGHTING):
        raise ValueError(
            f"steps of {step}% do not reach the weights in use, {_CURRENT_WEIGHTING}"
        )
    percents = range(0, 101, step)
    return [(a, b, 100 - a - b) for a in percents for b in percents if a + b <= 100]


def _score_sql(
    popularity_pct: int | str, energy_pct: int | str, danceability_pct: int | str
) -> str:
    return f"""popularity / {MAX_POPULARITY} * ({popularity_pct} / 100) + energy * ({energy_pct} / 100)
               + danceability * ({danceability_pct} / 100)"""


def _top_tracks_per_weighting(
    tracks: DataFrame, lower_bounds: Mapping[Weighting, float], count: int
) -> DataFrame:
    """Return the top ``count`` tracks per weighting, ignoring scores below its lower bound."""
    grid_sql = ", ".join(
        f"struct({a}, {b}, {c}, {double(bound)})"
        for (a, b, c), bound in lower_bounds.items()
    )
    candidates = (
        tracks.selectExpr(
            "*",
            f"inline(array({grid_sql})) AS ({', '.join(_WEIGHT_PCT_COLUMNS)}, floor)",
        )
        .withColumn("score", F.expr(_score_sql(*_WEIGHT_PCT_COLUMNS)))
        .filter("score >= floor")
    )
    return top_n_per_group(
        candidates, _WEIGHT_PCT_COLUMNS, [F.desc("score"), F.asc("track_id")], count
    )


def _score_lower_bounds(
    tracks: DataFrame, weightings: list[Weighting], count: int
) -> dict[Weighting, float]:
    """Return a lower bound on the top ``count`` scores for each weighting, used for pruning."""
    anchor_top_tracks = (
        tracks.orderBy(F.expr(_score_sql(*anchor)).desc(), "track_id").limit(count)
        for anchor in _ANCHOR_WEIGHTINGS
    )
    unbounded = dict.fromkeys(weightings, -math.inf)
    ranked = _top_tracks_per_weighting(
        reduce(DataFrame.union, anchor_top_tracks).distinct(), unbounded, count
    )
    cutoff_rows = (
        ranked.filter(f"rank_no = {count}")
        .select(*_WEIGHT_PCT_COLUMNS, "score")
        .collect()
    )
    return unbounded | {tuple(weighting): score for *weighting, score in cutoff_rows}


def sweep_weights(
    tracks: DataFrame, step: int = 5, count: int = DEFAULT_TOP_N
) -> DataFrame:
    """Summarize the top ``count`` clean tracks for every weighting in steps of ``step`` percent.

    Each row has the number of ranked tracks, their mean values, and the overlap with the current
    weighting's top N (``shared_tracks``). Ties are broken by track ID, nulls first. Rankings are
    exact: a small set of top tracks gives a lower bound for each weighting, and scores below it
    are pruned before the sort and shuffle.
    """
    weightings = _build_weight_grid(step)
    score_inputs = materialize(tracks.select("track_id", *_SCORE_TERMS))
    is_current = F.expr(
        " AND ".join(
            f"{name} = {pct}"
            for name, pct in zip(_WEIGHT_PCT_COLUMNS, _CURRENT_WEIGHTING)
        )
    )
    summary = (
        _top_tracks_per_weighting(
            score_inputs, _score_lower_bounds(score_inputs, weightings, count), count
        )
        .withColumn("is_shared", F.max(is_current).over(Window.partitionBy("track_id")))
        .groupBy(*_WEIGHT_PCT_COLUMNS)
        .agg(
            F.count("*").alias("listed"),
            F.count_if("is_shared").alias("shared_tracks"),
            *(F.avg(term).alias(f"mean_{term}") for term in _SCORE_TERMS),
        )
    )
    grid = create_small_dataframe(
        tracks.sparkSession,
        weightings,
        ", ".join(f"{x} int" for x in _WEIGHT_PCT_COLUMNS),
    )
    return grid.join(summary, list(_WEIGHT_PCT_COLUMNS), "left").fillna(
        0, ["listed", "shared_tracks"]
    )
