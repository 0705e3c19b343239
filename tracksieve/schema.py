"""Column names and schemas of the track tables, from the raw catalog to the training handoff."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

AUDIO_FEATURES = (
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
)
DERIVED_FEATURES = ("energy_dance_interaction", "tempo_bucket")
FEATURES = AUDIO_FEATURES + DERIVED_FEATURES

FEATURE_PREFIX = "feat_"
SCALED_FEATURES = tuple(FEATURE_PREFIX + name for name in FEATURES)

TEXT_FIELDS = ("track_id", "track_name", "artists", "track_genre")
NUMERIC_FIELDS = ("popularity", *AUDIO_FEATURES)
TRACK_FIELDS = TEXT_FIELDS + NUMERIC_FIELDS
REQUIRED_FIELDS = ("track_name", *NUMERIC_FIELDS)
OPTIONAL_FIELDS = ("track_id", "artists", "track_genre")

# Holds the raw text of a CSV record that could not be parsed against its header.
MALFORMED_TEXT_COLUMN = "malformed_text"

HANDOFF_COLUMNS = (
    "liked",
    "engagement_score",
    "popularity",
    "track_name",
    *SCALED_FEATURES,
    *OPTIONAL_FIELDS,
)
RECOMMENDATION_COLUMNS = (
    "track_name",
    "artists",
    "track_genre",
    "engagement_score",
    "like_probability",
    "popularity",
)

_RAW_FIELDS_DDL = ", ".join(f"{name} string" for name in TRACK_FIELDS)
_PREDICTION_FIELDS_DDL = """track_id string, run_date date, model_name string, liked int,
                 like_probability double"""

CATALOG_SCHEMA = f"row_id bigint, {_RAW_FIELDS_DDL}"
FEED_SCHEMA = f"update_id bigint, fetched_at timestamp_ntz, arrived_at timestamp_ntz, {_RAW_FIELDS_DDL}"
DELIVERY_SCHEMA = "file_id bigint, line_no bigint, line_text string"
FOLD_SCORE_SCHEMA = f"{_PREDICTION_FIELDS_DDL}, fold_no int"
HOLDOUT_SCORE_SCHEMA = f"""{_PREDICTION_FIELDS_DDL}, engagement_score double, popularity int,
                           track_name string, artists string, track_genre string"""


def feature_columns(handoff_df: DataFrame) -> list[str]:
    """Return the model input columns (those with the feature prefix), in schema order."""
    return [name for name in handoff_df.columns if name.startswith(FEATURE_PREFIX)]


def feature_name(column: str) -> str:
    """Strip the feature prefix from a column name for display in reports."""
    return column.removeprefix(FEATURE_PREFIX)


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the columns in ``names`` that exist in ``df``, in the given order."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def require_columns(
    df: DataFrame, names: Iterable[str], table_description: str
) -> None:
    """Raise a ``ValueError`` listing any columns in ``names`` that are missing from ``df``."""
    columns = set(df.columns)
    missing_cols = [name for name in names if name not in columns]
    if missing_cols:
        raise ValueError(
            f"{table_description} lacks required columns: {', '.join(missing_cols)}"
        )
