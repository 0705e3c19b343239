"""DuckDB reference SQL for the ranking queries."""

from tracksieve.queries.shared_sql import (
    ORDER_BY_ENGAGEMENT,
    F1_SQL,
    WITH_CATALOG,
    WITH_SCORES,
)

_RANKING_COLUMNS = """track_id, track_name, artists, track_genre, engagement_score, like_probability,
             popularity"""

_WITH_CANDIDATES = f"""{WITH_SCORES},
candidates AS (
    SELECT *, row_number() OVER (PARTITION BY run_date {ORDER_BY_ENGAGEMENT}) AS place
    FROM counted WHERE model_name = 'gbt' AND predicted = 1)"""

FILTER_THEN_RANK = f"""{_WITH_CANDIDATES}
SELECT run_date, place AS rank_no, {_RANKING_COLUMNS}, count(*) OVER (PARTITION BY run_date) AS candidates
FROM candidates"""

TOP_RECOMMENDATIONS_EXPORT = f"""{_WITH_CANDIDATES}
SELECT place::INTEGER AS rank_no, nullif(track_name, '') AS track_name,
       nullif(artists, '') AS artists, nullif(track_genre, '') AS track_genre, engagement_score,
       like_probability, popularity, nullif(left(track_name, 43), '') AS display_name
FROM candidates
WHERE place <= 100 AND run_date = (SELECT max(run_date) FROM candidates)"""

RECOMMEND_WITH_BEST_MODEL = f"""{WITH_SCORES},
winners AS (
    SELECT run_date, first(model_name ORDER BY f1 DESC, model_name) AS model_name
    FROM (SELECT run_date, model_name, {F1_SQL} AS f1
          FROM counted WHERE model_name IN ('gbt', 'random_forest') GROUP BY ALL)
    GROUP BY run_date)
SELECT run_date, (row_number() OVER (PARTITION BY run_date {ORDER_BY_ENGAGEMENT}))::INTEGER AS rank_no,
       model_name, {_RANKING_COLUMNS}
FROM counted JOIN winners USING (run_date, model_name)
WHERE predicted = 1 QUALIFY rank_no <= 100"""

TOP_TRACKS_PER_GENRE = f"""{_WITH_CANDIDATES}
SELECT run_date, track_genre,
       (row_number() OVER (PARTITION BY run_date, track_genre ORDER BY place))::INTEGER AS rank_no,
       track_id, track_name, artists, engagement_score, like_probability, popularity
FROM candidates QUALIFY rank_no <= 10"""

TOP_DISTINCT_SONGS = f"""{_WITH_CANDIDATES},
songs AS (
    SELECT *, count(*) OVER song AS releases FROM candidates
    WINDOW song AS (PARTITION BY run_date, lower(trim(track_name, ' ')),
                                 lower(trim(coalesce(artists, ''), ' ')))
    QUALIFY place = min(place) OVER song)
SELECT run_date, (row_number() OVER (PARTITION BY run_date ORDER BY place))::INTEGER AS rank_no,
       {_RANKING_COLUMNS}, releases
FROM songs QUALIFY rank_no <= 100"""

RANKING_PRECISION = f"""{WITH_SCORES},
lists AS (
    SELECT *, 'filter_then_rank' AS strategy,
           CASE WHEN predicted = 1
                THEN row_number() OVER (
                    PARTITION BY run_date, model_name, predicted {ORDER_BY_ENGAGEMENT})
           END AS place
    FROM counted
    UNION ALL
    SELECT *, 'engagement_only',
           row_number() OVER (PARTITION BY run_date, model_name {ORDER_BY_ENGAGEMENT})
    FROM counted
    UNION ALL
    SELECT *, 'probability_only',
           row_number() OVER (PARTITION BY run_date, model_name
                              ORDER BY like_probability DESC, track_id)
    FROM counted)
SELECT run_date, model_name, strategy, top_k, count(*) FILTER (place <= top_k) AS listed,
       count(*) FILTER (place <= top_k AND liked = 1) AS hits,
       avg(liked) FILTER (place <= top_k) AS precision_score,
       avg(engagement_score) FILTER (place <= top_k) AS mean_engagement
FROM (SELECT *, unnest([10, 100, 1000]) AS top_k FROM lists)
GROUP BY run_date, model_name, strategy, top_k"""

RECOMMENDATION_CHURN = f"""{_WITH_CANDIDATES},
lists AS (SELECT run_date AS listed_on, track_id, place FROM candidates WHERE place <= 100),
runs AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_run_date
    FROM (SELECT DISTINCT run_date FROM candidates) QUALIFY previous_run_date IS NOT NULL),
places AS (
    SELECT run_date, track_id, previous_run_date,
           (max(place) FILTER (listed_on = run_date))::INTEGER AS rank_no,
           (max(place) FILTER (listed_on = previous_run_date))::INTEGER AS previous_rank_no
    FROM runs JOIN lists ON listed_on IN (run_date, previous_run_date)
    GROUP BY run_date, track_id, previous_run_date)
SELECT *, CASE WHEN rank_no IS NULL THEN 'left'
               WHEN previous_rank_no IS NULL THEN 'entered' ELSE 'stayed' END AS status
FROM places"""

MISSED_HITS = f"""{WITH_SCORES}
SELECT run_date, (row_number() OVER (PARTITION BY run_date {ORDER_BY_ENGAGEMENT}))::INTEGER AS rank_no,
       {_RANKING_COLUMNS}
FROM counted WHERE model_name = 'gbt' AND liked = 1 AND predicted = 0 QUALIFY rank_no <= 100"""

GENRE_EXPOSURE = f"""{WITH_SCORES},
genres AS (
    SELECT run_date, track_genre, count(*) AS scored_tracks,
           count(*) FILTER (predicted = 1) AS candidate_tracks,
           count(*) FILTER (predicted = 1 AND place <= 100) AS listed_tracks
    FROM (SELECT *, row_number() OVER (PARTITION BY run_date, predicted {ORDER_BY_ENGAGEMENT}) AS place
          FROM counted WHERE model_name = 'gbt')
    GROUP BY ALL)
SELECT *, scored_tracks / sum(scored_tracks) OVER run AS scored_share,
       candidate_tracks / nullif(sum(candidate_tracks) OVER run, 0) AS candidate_share,
       listed_tracks / nullif(sum(listed_tracks) OVER run, 0) AS listed_share
FROM genres WINDOW run AS (PARTITION BY run_date)"""

ENGAGEMENT_WEIGHT_SWEEP = f"""{WITH_CATALOG},
choices AS (
    SELECT a::INTEGER AS a, b::INTEGER AS b, (100 - a - b)::INTEGER AS c
    FROM range(0, 101, 5) AS x(a), range(0, 101, 5) AS y(b) WHERE a + b <= 100),
lists AS (
    SELECT * FROM choices, clean WHERE popularity > 60
    QUALIFY row_number() OVER (
        PARTITION BY a, b
        ORDER BY popularity / 100 * (a / 100) + energy * (b / 100) + danceability * (c / 100) DESC,
                 track_id NULLS FIRST) <= 100)
SELECT a AS popularity_pct, b AS energy_pct, c AS danceability_pct, count(row_id) AS listed,
       count(*) FILTER (row_id IN (SELECT row_id FROM lists WHERE a = 50 AND b = 25))
           AS shared_tracks,
       avg(popularity) AS mean_popularity, avg(energy) AS mean_energy,
       avg(danceability) AS mean_danceability
FROM choices LEFT JOIN lists USING (a, b, c) GROUP BY a, b, c"""
