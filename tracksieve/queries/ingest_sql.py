"""DuckDB reference SQL for the ingest queries."""

from tracksieve.queries.shared_sql import (
    AUDIO_FEATURES,
    IS_COMPLETE,
    ENGINEERED_COLUMNS_SQL,
    TRACK_FIELDS_SQL,
    HANDOFF_COLUMNS_SQL,
    IS_IN_RANGE,
    NUMERIC_FIELDS,
    REQUIRED_FIELDS,
    TEXT_FIELDS,
    TYPED_FIELDS_SQL,
    WITH_CATALOG,
    expand_template,
    standardized_columns_sql,
)

TYPED_TRACKS = f"{WITH_CATALOG} SELECT * FROM typed"

CLEAN_TRACKS = f"{WITH_CATALOG} SELECT * FROM clean"

INGEST_TRACKS = f"{WITH_CATALOG} SELECT {HANDOFF_COLUMNS_SQL} FROM engineered"

LAND_RAW_CSV = f"""
SELECT row_id, {expand_template("nullif({name}, '') AS {name}", TEXT_FIELDS + NUMERIC_FIELDS)} FROM raw_tracks"""

CLEAN_TRACKS_FILTER_FIRST = f"""{WITH_CATALOG}
SELECT *, row_id NOT IN (SELECT row_id FROM clean) AS rescued
FROM complete WHERE {IS_IN_RANGE}
QUALIFY row_id = min(row_id) OVER (PARTITION BY track_id)"""

REJECTED_TRACKS = f"""{WITH_CATALOG}
SELECT row_id, 'incomplete' AS reason,
       CASE {expand_template("WHEN {name} IS NULL THEN '{name}'", REQUIRED_FIELDS, " ")} END AS field_name,
       NULL::BIGINT AS duplicate_of
FROM typed WHERE NOT {IS_COMPLETE}
UNION ALL
SELECT row_id, 'duplicate', NULL, min(row_id) OVER (PARTITION BY track_id) AS first_row_id
FROM complete QUALIFY row_id > first_row_id
UNION ALL
SELECT row_id, 'out_of_range',
       CASE WHEN popularity NOT BETWEEN 0 AND 100 THEN 'popularity'
            WHEN loudness NOT BETWEEN -60 AND 0 THEN 'loudness' ELSE 'tempo' END,
       NULL
FROM firsts WHERE NOT {IS_IN_RANGE}"""

INGEST_AUDIT = f"""{WITH_CATALOG},
sizes AS (
    SELECT (SELECT count(*) FROM typed) AS raw_rows,
           (SELECT count(*) FROM complete) AS complete_rows,
           (SELECT count(*) FROM firsts) AS first_rows,
           (SELECT count(*) FROM clean) AS clean_rows,
           (SELECT count(*) FROM clean WHERE popularity > 60) AS liked_rows,
           (SELECT count(*) FROM clean WHERE popularity <= 60) AS not_liked_rows)
SELECT raw_rows, raw_rows - complete_rows AS incomplete_rows,
       complete_rows - first_rows AS duplicate_rows, first_rows - clean_rows AS out_of_range_rows,
       raw_rows - clean_rows AS dropped_rows, clean_rows, liked_rows, not_liked_rows,
       100 * liked_rows / nullif(clean_rows, 0) AS liked_pct,
       100 * not_liked_rows / nullif(clean_rows, 0) AS not_liked_pct
FROM sizes"""

_TEXT_QUALITY_TEMPLATE = """
    SELECT '{name}' AS field_name, count(*) - count({name}) AS missing_values,
           0::BIGINT AS unreadable_values, 0::BIGINT AS out_of_range_values,
           count({name}) AS good_values, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value
    FROM typed"""
_NUMERIC_QUALITY_TEMPLATE = """
    SELECT '{name}', count(*) FILTER (coalesce(given, '') = ''),
           count(*) FILTER (given != '' AND x IS NULL), count(*) FILTER (NOT within),
           count(*) FILTER (within), min(x), max(x)
    FROM (SELECT raw_tracks.{name} AS given, typed.{name}::DOUBLE AS x,
                 CASE '{name}' WHEN 'popularity' THEN x BETWEEN 0 AND 100
                               WHEN 'loudness' THEN x BETWEEN -60 AND 0
                               WHEN 'tempo' THEN x > 0 ELSE x BETWEEN 0 AND 1 END AS within
          FROM raw_tracks JOIN typed USING (row_id))"""
COLUMN_QUALITY = f"""{WITH_CATALOG}
{expand_template(_TEXT_QUALITY_TEMPLATE, TEXT_FIELDS, " UNION ALL ")}
UNION ALL
{expand_template(_NUMERIC_QUALITY_TEMPLATE, NUMERIC_FIELDS, " UNION ALL ")}"""

DUPLICATE_TRACK_CONFLICTS = f"""{WITH_CATALOG}
SELECT track_id, count(*) AS copies, min(row_id) AS first_row_id,
       count(DISTINCT track_genre) AS genres,
       min(popularity) AS min_popularity, max(popularity) AS max_popularity,
       count(DISTINCT popularity > 60) = 2 AS label_conflict,
       {expand_template("count(DISTINCT {name}) > 1", AUDIO_FEATURES, " OR ")} AS audio_conflict
FROM complete WHERE track_id IS NOT NULL
GROUP BY track_id HAVING copies > 1"""

_CSV_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^",\r\n]*'
_CSV_VALUE_TEMPLATE = (
    "CASE WHEN NOT malformed THEN fields[list_position(header, '{name}')] END AS {name}"
)
_WITH_DELIVERIES = f"""
WITH split AS (
    SELECT DISTINCT file_id, line_no,
           CASE WHEN regexp_full_match(line_text || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)+')
                THEN [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
                      FOR f IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)]
           END AS fields
    FROM track_lines),
matched AS (
    SELECT *, coalesce(len(fields) != len(header), true) AS malformed
    FROM split LEFT JOIN (SELECT file_id, fields AS header FROM split WHERE line_no = 0)
         USING (file_id)),
lines AS (
    SELECT file_id, line_no, malformed, coalesce(header, []) AS header, {TYPED_FIELDS_SQL}
    FROM (SELECT *, {expand_template(_CSV_VALUE_TEMPLATE, TEXT_FIELDS + NUMERIC_FIELDS)} FROM matched))"""

READ_TRACK_CSV = f"""{_WITH_DELIVERIES}
SELECT file_id, line_no, malformed, {TRACK_FIELDS_SQL} FROM lines WHERE line_no != 0"""

CSV_DELIVERY_REPORT = f"""{_WITH_DELIVERIES}
SELECT file_id, count(*) FILTER (line_no != 0) AS records,
       count(*) FILTER (line_no != 0 AND malformed) AS malformed_records,
       count(*) FILTER (line_no != 0 AND {IS_COMPLETE}) AS complete_records,
       [n FOR n IN {sorted(REQUIRED_FIELDS)} IF NOT list_contains(header, n)] AS missing_required,
       [n FOR n IN ['artists', 'track_genre', 'track_id'] IF NOT list_contains(header, n)]
           AS missing_optional
FROM lines GROUP BY file_id, header"""

INGEST_CSV_DELIVERIES = f"""{_WITH_DELIVERIES},
firsts AS (
    SELECT *, list_contains(header, 'track_id') AS has_ids
    FROM lines WHERE line_no != 0 AND {IS_COMPLETE}
    QUALIFY NOT has_ids
         OR row_number() OVER (PARTITION BY has_ids, track_id ORDER BY file_id, line_no) = 1)
SELECT file_id, line_no, track_id, track_name, artists, track_genre, popularity, liked,
       engagement_score, {standardized_columns_sql()}
FROM (SELECT *, {ENGINEERED_COLUMNS_SQL} FROM firsts WHERE {IS_IN_RANGE})"""
