"""DuckDB reference SQL for the feature queries."""

from tracksieve.queries.shared_sql import (
    WITH_CATALOG,
    standardized_columns_sql,
    with_split,
)

ENGINEER_FEATURES = f"""{WITH_CATALOG}
SELECT row_id, track_id, popularity, liked, popularity / 100 AS popularity_norm, engagement_score,
       energy_dance_interaction, tempo_bucket
FROM engineered"""

SCALER_STATS = f"{WITH_CATALOG} SELECT * FROM scaling"

STANDARDIZE_ON_TRAIN = f"""{WITH_CATALOG}
SELECT row_id, track_id, liked, split_name, {standardized_columns_sql("split_name = 'train'")}
FROM {with_split("engineered")}"""

LOAD_FEATURE_HANDOFF = """
WITH features AS (
    SELECT column_name FROM (DESCRIBE track_features) WHERE starts_with(column_name, 'feat_'))
SELECT count(*) AS total_rows, count(*) FILTER (liked = 1) AS liked_rows,
       100 * avg(liked) AS liked_pct,
       count(*) FILTER ((liked = 1) != (popularity > 60)) AS mislabelled_rows,
       (SELECT count(*)::INTEGER FROM features) AS feature_count,
       (SELECT list(column_name) FROM features) AS feature_columns
FROM track_features"""

STRATIFIED_SPLIT = (
    f"SELECT track_id, liked, split_name FROM {with_split('track_features')}"
)

STABLE_HASH_SPLIT = """
SELECT track_id, liked, ('0x' || left(md5('42:' || track_id), 8))::BIGINT AS draw,
       CASE WHEN draw < 3435973837 THEN 'train' ELSE 'test' END AS split_name
FROM track_features"""

SONGS_ACROSS_SPLIT = f"""
SELECT lower(trim(track_name, ' ')) AS song, lower(trim(coalesce(artists, ''), ' ')) AS credit,
       count(*) FILTER (split_name = 'train') AS train_releases,
       count(*) FILTER (split_name = 'test') AS test_releases,
       count(DISTINCT liked) = 1 AS labels_agree
FROM {with_split("track_features")} GROUP BY song, credit HAVING count(DISTINCT split_name) = 2"""

CLASS_WEIGHTS = f"""
WITH sizes AS (
    SELECT count(*) FILTER (liked = 0) AS n0, count(*) FILTER (liked = 1) AS n1
    FROM {with_split("track_features")} WHERE split_name = 'train')
SELECT 0 AS liked, n0 AS train_rows, (n0 + n1) / nullif(2 * n0, 0) AS balanced_weight,
       1::DOUBLE AS boost_weight
FROM sizes
UNION ALL
SELECT 1, n1, (n0 + n1) / nullif(2 * n1, 0), n0 / nullif(n1, 0) FROM sizes"""

PUBLISH_FEATURES_BY_GENRE = """
SELECT nullif(track_genre, '') AS track_genre, count(*) AS tracks,
       sum(liked)::BIGINT AS liked_tracks, avg(engagement_score) AS mean_engagement
FROM track_features GROUP BY 1"""
