"""DuckDB reference SQL for the final results of the streaming queries."""

from tracksieve.queries.shared_sql import (
    ORDER_BY_ENGAGEMENT,
    FEED_CTES,
    TRACK_FIELDS_SQL,
    HANDOFF_WELCH_TESTS,
    ROUNDED_TEST_COLUMNS,
)

STREAM_INGEST_UPDATES = f"""WITH {FEED_CTES}
SELECT update_id, fetched_at, {TRACK_FIELDS_SQL}, liked, engagement_score, energy_dance_interaction,
       tempo_bucket
FROM valid"""

STREAM_TOP_TRACKS = f"""WITH {FEED_CTES}
SELECT (row_number() OVER ({ORDER_BY_ENGAGEMENT}))::INTEGER AS rank_no, track_id, track_name, artists,
       track_genre, popularity, engagement_score, update_id
FROM newest WHERE popularity > 60 QUALIFY rank_no <= 100"""

STREAM_DAILY_AUDIT = f"""WITH {FEED_CTES}
SELECT fetched_at::DATE AS fetch_date, count(*) AS updates,
       count(*) FILTER (arrived_at > fetched_at + INTERVAL 1 HOUR) AS late_updates,
       count(liked) AS valid_updates, count(*) - count(liked) AS rejected_updates,
       count(*) FILTER (liked = 1) AS liked_updates, 100 * avg(liked) AS liked_pct
FROM updates LEFT JOIN (SELECT update_id, liked FROM valid) USING (update_id)
WHERE fetched_at IS NOT NULL GROUP BY fetch_date"""

STREAM_HYPOTHESIS_TESTS = f"""
SELECT feature, liked_tracks, not_liked_tracks, {ROUNDED_TEST_COLUMNS} FROM {HANDOFF_WELCH_TESTS}"""
