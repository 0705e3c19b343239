"""DuckDB reference SQL for the queries that combine the catalog and the update feed."""

from tracksieve.queries.shared_sql import (
    ENGINEERED_COLUMNS_SQL,
    FEATURES,
    FEED_CTES,
    TRACK_FIELDS_SQL,
    HANDOFF_COLUMNS_SQL,
    WITH_CATALOG,
    unpivot_features_sql,
    expand_template,
)

_WITH_MERGED = f"""{WITH_CATALOG}, {FEED_CTES},
merged AS (
    SELECT *, {ENGINEERED_COLUMNS_SQL}
    FROM (SELECT {TRACK_FIELDS_SQL}, update_id, fetched_at FROM newest
          UNION ALL
          SELECT {TRACK_FIELDS_SQL}, NULL, NULL FROM clean
          WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM newest)))"""

UPSERT_CATALOG = f"""{_WITH_MERGED}
SELECT {TRACK_FIELDS_SQL}, liked, engagement_score, update_id, fetched_at FROM merged"""

REFRESH_FEATURE_HANDOFF = f"{_WITH_MERGED} SELECT {HANDOFF_COLUMNS_SQL} FROM merged"

_CATALOG_SCALING_TEMPLATE = """
    (SELECT coalesce(({name} - mean_value) / nullif(std_dev, 0), 0)
     FROM scaling WHERE feature = '{name}') AS feat_{name}"""
PREPARE_NEW_TRACKS = f"""{WITH_CATALOG}, {FEED_CTES}
SELECT track_id, update_id, popularity, liked, engagement_score,
       {expand_template(_CATALOG_SCALING_TEMPLATE, FEATURES)}
FROM newest ANTI JOIN raw_tracks USING (track_id)"""

LABEL_FLIPS = f"""{WITH_CATALOG}, {FEED_CTES}
SELECT update_id, track_id, fetched_at,
       coalesce(lag(valid.popularity) OVER (PARTITION BY track_id ORDER BY fetched_at, update_id),
                clean.popularity) AS previous_popularity,
       valid.popularity, liked
FROM valid LEFT JOIN clean USING (track_id)
QUALIFY (valid.popularity > 60) != (previous_popularity > 60)"""

FEATURE_DRIFT = f"""{WITH_CATALOG}, {FEED_CTES},
weekly AS (
    SELECT *, date_trunc('week', fetched_at)::DATE AS week_start FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY week_start, track_id ORDER BY fetched_at DESC, update_id DESC) = 1)
SELECT week_start, feature, count(*) AS tracks, avg(x) AS week_mean, stddev_samp(x) AS week_std,
       (avg(x) - mean_value) / nullif(std_dev, 0) AS mean_shift
FROM {unpivot_features_sql("weekly")} JOIN scaling USING (feature)
GROUP BY week_start, feature, mean_value, std_dev"""
