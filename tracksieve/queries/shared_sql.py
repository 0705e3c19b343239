"""Shared DuckDB SQL fragments for the ``*_sql`` modules.

These reimplement every business rule as simply as possible, without importing the library's
constants, so that they validate the Spark jobs independently.
"""

from collections.abc import Iterable

AUDIO_FEATURES = (
    "danceability energy loudness speechiness acousticness instrumentalness liveness valence tempo"
).split()
FEATURES = [*AUDIO_FEATURES, "energy_dance_interaction", "tempo_bucket"]
TEXT_FIELDS = ["track_id", "track_name", "artists", "track_genre"]
NUMERIC_FIELDS = ["popularity", *AUDIO_FEATURES]
REQUIRED_FIELDS = ["track_name", *NUMERIC_FIELDS]


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format the template with each ``{name}`` and its 1-based index ``{no}``; join the results."""
    return separator.join(
        template.format(name=name, no=index) for index, name in enumerate(names, 1)
    )


TRACK_FIELDS_SQL = expand_template("{name}", TEXT_FIELDS + NUMERIC_FIELDS)
IS_COMPLETE = (
    "(" + expand_template("{name} IS NOT NULL", REQUIRED_FIELDS, " AND ") + ")"
)
IS_IN_RANGE = (
    "(tempo > 0 AND loudness BETWEEN -60 AND 0 AND popularity BETWEEN 0 AND 100)"
)
ORDER_BY_ENGAGEMENT = "ORDER BY engagement_score DESC, track_id"

_TRIM_TEMPLATE = (
    "trim({name}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
)
_CAST_INTEGER_TEMPLATE = f"""
    CASE WHEN regexp_full_match({_TRIM_TEMPLATE}, '[+-]?[0-9]+')
         THEN try_cast({_TRIM_TEMPLATE} AS INTEGER) END AS {{name}}"""
_CAST_DOUBLE_TEMPLATE = f"""
    CASE WHEN regexp_full_match({_TRIM_TEMPLATE}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(try_cast({_TRIM_TEMPLATE} AS DOUBLE))
         THEN try_cast({_TRIM_TEMPLATE} AS DOUBLE) END AS {{name}}"""
TYPED_FIELDS_SQL = ", ".join(
    [
        expand_template("nullif({name}, '') AS {name}", TEXT_FIELDS),
        expand_template(_CAST_INTEGER_TEMPLATE, ["popularity"]),
        expand_template(_CAST_DOUBLE_TEMPLATE, AUDIO_FEATURES),
    ]
)

ENGINEERED_COLUMNS_SQL = """
    (popularity > 60)::INTEGER AS liked,
    popularity / 100 * 0.5::DOUBLE + energy * 0.25::DOUBLE + danceability * 0.25::DOUBLE
        AS engagement_score,
    energy * danceability AS energy_dance_interaction,
    (CASE WHEN tempo < 90 THEN 0 WHEN tempo < 130 THEN 1 ELSE 2 END)::DOUBLE AS tempo_bucket"""


def standardized_columns_sql(fit_condition: str = "true") -> str:
    """Build SQL for the z-scored ``feat_`` columns, fitted on rows matching ``fit_condition``."""
    window_clause = f"FILTER (WHERE {fit_condition}) OVER ()"
    template = f"""
        CASE WHEN min({{name}}) {window_clause} < max({{name}}) {window_clause}
             THEN ({{name}} - avg({{name}}) {window_clause}) / stddev_samp({{name}}) {window_clause}
             ELSE 0::DOUBLE END AS feat_{{name}}"""
    return expand_template(template, FEATURES)


def unpivot_features_sql(table: str, prefix: str = "") -> str:
    """Build a subquery that unpivots the features into ``feature``, ``feature_no`` and ``x``."""
    template = (
        f"SELECT *, '{{name}}' AS feature, {{no}} AS feature_no, {prefix}{{name}} AS x"
    )
    return (
        "(" + expand_template(f"{template} FROM {table}", FEATURES, " UNION ALL ") + ")"
    )


def with_split(table: str) -> str:
    """Build a subquery that adds the stratified train/test assignment as ``split_name``."""
    return f"""(
        SELECT *, CASE WHEN row_number() OVER (
                           PARTITION BY liked
                           ORDER BY left(md5('42:' || coalesce(track_id, '')), 8),
                                    coalesce(track_id, ''))
                        <= 4 * count(*) OVER (PARTITION BY liked) // 5
                  THEN 'train' ELSE 'test' END AS split_name
        FROM {table})"""


FEATURE_NAMES_TABLE = (
    "(VALUES "
    + expand_template("('{name}', {no})", FEATURES)
    + ") AS listed(feature, feature_no)"
)

HANDOFF_COLUMNS_SQL = f"""liked, engagement_score, popularity, track_name, {standardized_columns_sql()},
              track_id, artists, track_genre"""

WITH_CATALOG = f"""
WITH typed AS (SELECT row_id, {TYPED_FIELDS_SQL} FROM raw_tracks),
complete AS (SELECT * FROM typed WHERE {IS_COMPLETE}),
firsts AS (SELECT * FROM complete QUALIFY row_id = min(row_id) OVER (PARTITION BY track_id)),
clean AS (SELECT * FROM firsts WHERE {IS_IN_RANGE}),
engineered AS (SELECT *, {ENGINEERED_COLUMNS_SQL} FROM clean),
scaling AS (
    SELECT feature, feature_no, count(x) AS tracks, avg(x) AS mean_value,
           CASE WHEN count(x) > 1 AND min(x) = max(x) THEN 0 ELSE stddev_samp(x) END AS std_dev
    FROM {FEATURE_NAMES_TABLE} LEFT JOIN {unpivot_features_sql("engineered")} USING (feature, feature_no)
    GROUP BY ALL)"""

FEED_CTES = f"""
updates AS (
    SELECT update_id, fetched_at, arrived_at, {TYPED_FIELDS_SQL}
    FROM (SELECT DISTINCT * FROM track_updates)),
valid AS (
    SELECT *, {ENGINEERED_COLUMNS_SQL} FROM updates
    WHERE track_id IS NOT NULL AND fetched_at IS NOT NULL AND {IS_COMPLETE} AND {IS_IN_RANGE}),
newest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC, update_id DESC) = 1)
"""

WITH_SCORES = """
WITH counted AS (
    SELECT *, (like_probability > 0.5)::INTEGER AS predicted
    FROM holdout_scores WHERE like_probability BETWEEN 0 AND 1)"""

F1_SQL = "coalesce(2 * sum(liked * predicted) / nullif(sum(liked + predicted), 0), 0)"

# ROC AUC using the rank-sum formula. Expects the output of ``with_mid_ranks``.
AUC_SQL = """(sum(liked * mid_rank) - sum(liked) * (sum(liked) + 1) / 2)
         / nullif(sum(liked) * sum(1 - liked), 0)"""


def with_mid_ranks(table: str, group_cols: str, score_col: str) -> str:
    """Build a subquery that adds ``mid_rank`` by score, giving tied rows their average rank."""
    return f"""(
        SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY {score_col})
                  + (count(*) OVER (PARTITION BY {group_cols}, {score_col}) - 1) / 2 AS mid_rank
        FROM {table})"""


def welch_test_sql(table: str, group_cols: str = "") -> str:
    """Build a subquery of unrounded Welch's t-tests over ``unpivot_features_sql`` rows.

    Substituting t = sqrt(df) tan(u) turns the Student's t density into a power of cos(u), which
    is integrated with Simpson's rule to get the p-value.
    """
    return f"""(
    WITH moments AS (
        SELECT {group_cols} feature, feature_no,
               count(x) FILTER (liked = 1) AS liked_tracks,
               count(x) FILTER (liked = 0) AS not_liked_tracks,
               avg(x) FILTER (liked = 1) AS liked_mean,
               avg(x) FILTER (liked = 0) AS not_liked_mean,
               var_samp(x) FILTER (liked = 1) / liked_tracks AS e1,
               var_samp(x) FILTER (liked = 0) / not_liked_tracks AS e0,
               count(DISTINCT (liked, x)) > 2 AS varies,
               CASE WHEN min(x) < max(x) THEN stddev_samp(x) END AS overall_std
        FROM {table} GROUP BY {group_cols} feature, feature_no),
    statistics AS (
        SELECT *, CASE WHEN varies THEN (liked_mean - not_liked_mean) / sqrt(e1 + e0) END
                      AS t_statistic,
               CASE WHEN varies THEN (e1 + e0) ** 2
                    / (e1 ** 2 / (liked_tracks - 1) + e0 ** 2 / (not_liked_tracks - 1)) END AS df
        FROM moments),
    steps AS (SELECT *, atan(abs(t_statistic) / sqrt(df)) / 4000 AS step FROM statistics),
    tails AS (
        SELECT *, 1 - 2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi()) * step / 3
                  * list_sum([(CASE WHEN i IN (0, 4000) THEN 1 ELSE 2 + 2 * (i % 2) END)
                              * pow(cos(i * step), df - 1) FOR i IN range(4001)]) AS p_value
        FROM steps)
    SELECT *, coalesce(p_value < 0.05, false) AS significant FROM tails)"""


ROUNDED_TEST_COLUMNS = """round(t_statistic, 4) AS t_statistic, abs(round(p_value, 6)) AS p_value,
    significant, round(liked_mean, 4) AS liked_mean, round(not_liked_mean, 4) AS not_liked_mean"""

HANDOFF_WELCH_TESTS = welch_test_sql(
    f"{FEATURE_NAMES_TABLE} LEFT JOIN {unpivot_features_sql('track_features', 'feat_')} USING (feature, feature_no)"
)
