"""DuckDB reference SQL for the analysis queries."""

from itertools import combinations

from tracksieve.queries.shared_sql import (
    AUC_SQL,
    FEATURE_NAMES_TABLE,
    FEATURES,
    HANDOFF_WELCH_TESTS,
    ROUNDED_TEST_COLUMNS,
    WITH_CATALOG,
    unpivot_features_sql,
    welch_test_sql,
    with_mid_ranks,
    with_split,
)

HYPOTHESIS_TESTS = f"""
SELECT (row_number() OVER (ORDER BY p_value NULLS LAST, feature_no))::INTEGER AS rank_no,
       * EXCLUDE (feature_no)
FROM (SELECT feature_no, feature, {ROUNDED_TEST_COLUMNS} FROM {HANDOFF_WELCH_TESTS})"""

HYPOTHESIS_TESTS_BY_GENRE = f"""
SELECT track_genre, feature, liked_tracks, not_liked_tracks, {ROUNDED_TEST_COLUMNS}
FROM {welch_test_sql(unpivot_features_sql("track_features", "feat_"), "track_genre,")}"""

_CLEAN_FEATURE_VALUES = f"{FEATURE_NAMES_TABLE} LEFT JOIN {unpivot_features_sql('engineered')} USING (feature, feature_no)"
FEATURE_EFFECT_SIZES = f"""{WITH_CATALOG}
SELECT feature, liked_mean, not_liked_mean, liked_mean - not_liked_mean AS difference,
       difference / overall_std AS effect_size,
       CASE WHEN significant AND difference > 0 THEN 'positive'
            WHEN significant THEN 'negative' ELSE 'none' END AS direction
FROM {welch_test_sql(_CLEAN_FEATURE_VALUES)}"""

_VARIABLES = sorted(
    [("popularity", "popularity"), *((name, f"feat_{name}") for name in FEATURES)]
)
FEATURE_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{name_a}' AS variable_a, '{name_b}' AS variable_b,
               CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END
                   AS correlation
        FROM track_features"""
    for (name_a, a), (name_b, b) in combinations(_VARIABLES, 2)
)

POPULARITY_THRESHOLD_SWEEP = f"""{WITH_CATALOG},
counts AS (
    SELECT threshold::INTEGER AS threshold,
           (SELECT count(*) FROM clean WHERE popularity = threshold) AS tracks_at,
           (SELECT count(*) FROM clean WHERE popularity > threshold) AS liked_tracks,
           (SELECT count(*) FROM clean) AS total
    FROM range(101) AS thresholds(threshold))
SELECT threshold, tracks_at, liked_tracks, 100 * liked_tracks / nullif(total, 0) AS liked_pct,
       (total - liked_tracks) / nullif(liked_tracks, 0) AS imbalance
FROM counts"""

LIKE_RATE_BY_FEATURE_DECILE = f"""
SELECT feature, decile, count(*) AS tracks, sum(liked)::BIGINT AS liked_tracks,
       avg(liked) AS like_rate, min(x) AS min_value, max(x) AS max_value
FROM (SELECT *, (1 + 10 * (rank() OVER (PARTITION BY feature ORDER BY x) - 1)
                     // count(*) OVER (PARTITION BY feature))::INTEGER AS decile
      FROM {unpivot_features_sql("track_features", "feat_")})
GROUP BY feature, decile"""

PREDICTOR_STRENGTH = f"""
WITH sides AS {with_split("track_features")},
train AS (SELECT * FROM sides WHERE split_name = 'train'),
test AS (SELECT * FROM sides WHERE split_name = 'test'),
scores AS (
    SELECT feature AS predictor, liked, x FROM {unpivot_features_sql("test", "feat_")}
    UNION ALL
    SELECT 'track_genre', liked, coalesce(
        (SELECT avg(liked) FROM train WHERE track_genre IS NOT DISTINCT FROM test.track_genre),
        (SELECT avg(liked) FROM train))
    FROM test),
areas AS (
    SELECT predictor, CASE WHEN EXISTS (FROM train) THEN {AUC_SQL} END AS auc_roc
    FROM {with_mid_ranks("scores", "predictor", "x")} GROUP BY predictor)
SELECT *, greatest(auc_roc, 1 - auc_roc) AS strength FROM areas"""

GENRE_PROFILE = f"""{WITH_CATALOG},
listed AS (
    SELECT clean.row_id, lower(trim(raw_tracks.track_genre, ' ')) AS genre
    FROM clean JOIN raw_tracks USING (track_id)
    UNION
    SELECT row_id, lower(trim(track_genre, ' ')) FROM clean)
SELECT genre, count(*) AS tracks, sum(liked)::BIGINT AS liked_tracks,
       avg(popularity) AS mean_popularity, avg(engagement_score) AS mean_engagement,
       count(*) FILTER (tempo < 90) AS slow_tracks,
       count(*) FILTER (tempo >= 90 AND tempo < 130) AS medium_tracks,
       count(*) FILTER (tempo >= 130) AS fast_tracks
FROM listed JOIN engineered USING (row_id)
WHERE genre != '' GROUP BY genre"""

ARTIST_PROFILE = """
SELECT artist, count(*) AS tracks, sum(liked)::BIGINT AS liked_tracks,
       avg(popularity) AS mean_popularity, avg(engagement_score) AS mean_engagement,
       first(track_id ORDER BY engagement_score DESC, track_id) AS top_track_id
FROM (SELECT DISTINCT track_id, liked, popularity, engagement_score,
             trim(unnest(string_split(artists, ';')), ' ') AS artist
      FROM track_features)
WHERE artist != '' GROUP BY artist"""
