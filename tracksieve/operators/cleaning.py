"""Cleaning of the raw catalog.

Rows go through three steps in order and are dropped at the first one they fail: a completeness
check, deduplication (keeping each track's first complete listing), and range validation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksieve.functions.parsing import (
    finite_or_null_sql,
    parse_number_sql,
    text_or_null_sql,
)
from tracksieve.functions.sql_text import quoted
from tracksieve.functions.validity import (
    first_missing_field,
    first_out_of_range_field,
    is_complete,
    is_in_range,
)
from tracksieve.operators.groups import join_lookup
from tracksieve.schema import (
    AUDIO_FEATURES,
    MALFORMED_TEXT_COLUMN,
    TEXT_FIELDS,
    TRACK_FIELDS,
    existing_columns,
)

_LISTING_COUNT_COLUMNS = ("listings", "complete_listings", "malformed_listings")


def cast_fields(raw: DataFrame) -> DataFrame:
    """Cast the track fields to their types; empty strings and unparseable numbers become null.

    Other columns pass through. Numeric fields are emitted by a single-row generator, because Spark
    would otherwise inline the parsing expressions into every downstream filter that uses them.
    """
    numeric_exprs = [
        f"{parse_number_sql('popularity', 'int')} AS popularity",
        *(f"{parse_number_sql(name, 'double')} AS {name}" for name in AUDIO_FEATURES),
    ]
    return raw.selectExpr(
        *(quoted(name) for name in raw.columns if name not in TRACK_FIELDS),
        *(
            f"{text_or_null_sql(name)} AS {name}"
            for name in existing_columns(raw, TEXT_FIELDS)
        ),
        f"inline(array(struct({', '.join(numeric_exprs)})))",
    ).selectExpr(
        f"* EXCEPT ({', '.join(AUDIO_FEATURES)})",
        *(f"{finite_or_null_sql(name)} AS {name}" for name in AUDIO_FEATURES),
    )


def cast_fields_with_original(raw: DataFrame) -> DataFrame:
    """Like ``cast_fields``, but also keep the raw track fields in an ``original`` struct."""
    return cast_fields(
        raw.withColumn("original", F.struct(*existing_columns(raw, TRACK_FIELDS)))
    )


def _deduplicate_listings(
    typed: DataFrame, is_eligible: Column, *aggregates: Column
) -> DataFrame:
    """Keep the eligible row with the lowest ``row_id`` per track ID, or nulls if none is eligible.

    ``row_id`` is unique, so each column can be aggregated independently. That lets Spark prune
    unused columns from the scan and the shuffle.
    """
    value_columns = [quoted(name) for name in typed.columns if name != "track_id"]
    return (
        typed.withColumn("_place", F.when(is_eligible, F.col("row_id")))
        .groupBy("track_id")
        .agg(
            *(F.expr(f"min_by({name}, _place) AS {name}") for name in value_columns),
            *aggregates,
        )
    )


def _is_malformed(raw: DataFrame) -> Column:
    return (
        F.col(MALFORMED_TEXT_COLUMN).isNotNull()
        if MALFORMED_TEXT_COLUMN in raw.columns
        else F.lit(False)
    )


def aggregate_listings(raw: DataFrame) -> DataFrame:
    """Return one row per track with its first complete listing and ``_LISTING_COUNT_COLUMNS``.

    Both the clean catalog and its audit can be derived from the result without another shuffle.
    If the catalog has no ``track_id`` column, each listing is treated as a separate track.
    """
    typed = cast_fields(raw)
    columns = [quoted(name) for name in typed.columns if name != MALFORMED_TEXT_COLUMN]
    conditions = zip(
        _LISTING_COUNT_COLUMNS,
        (F.lit(True), is_complete(), _is_malformed(raw)),
        strict=True,
    )
    if "track_id" not in typed.columns:
        return typed.select(
            *columns,
            *(condition.cast("long").alias(name) for name, condition in conditions),
        )
    counts = (F.count_if(condition).alias(name) for name, condition in conditions)
    return _deduplicate_listings(typed, is_complete(), *counts).select(
        *columns, *_LISTING_COUNT_COLUMNS
    )


def is_clean_track() -> Column:
    """Return a predicate matching the complete, in-range rows of ``aggregate_listings`` output."""
    return F.expr("complete_listings > 0") & is_in_range()


def select_clean_tracks(aggregated: DataFrame) -> DataFrame:
    """Filter ``aggregate_listings`` output to clean tracks and drop the count columns."""
    return aggregated.filter(is_clean_track()).drop(*_LISTING_COUNT_COLUMNS)


def clean(raw: DataFrame) -> DataFrame:
    """Return the clean catalog. A track is dropped if its first complete listing is out of range."""
    return select_clean_tracks(aggregate_listings(raw))


def clean_filter_first(raw: DataFrame) -> DataFrame:
    """Return each track's first listing that is both complete and in range.

    ``rescued`` flags the tracks that ``clean`` drops because an earlier listing is out of range.
    """
    typed = cast_fields(raw)
    first_complete = F.min(F.when(is_complete(), F.col("row_id"))).alias(
        "first_complete"
    )
    return (
        _deduplicate_listings(typed, is_complete() & is_in_range(), first_complete)
        .filter("row_id IS NOT NULL")
        .selectExpr(*typed.columns, "first_complete < row_id AS rescued")
    )


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return every row that ``clean`` drops, with the rejection reason and its raw values.

    ``field_name`` is the first invalid field, and ``duplicate_of`` is the track's first complete
    listing. Records the CSV reader could not parse are ``malformed`` and keep ``malformed_text``.
    """
    track_key = "coalesce(track_id, '')" if "track_id" in raw.columns else "row_id"
    keyed = raw.withColumn("track_key", F.expr(track_key))
    duplicate_keys = (
        cast_fields(keyed)
        .filter(is_complete())
        .groupBy("track_key")
        .agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("listings"))
        .filter("listings > 1")
    )
    joined = join_lookup(
        keyed, duplicate_keys, "track_key", F.xxhash64("row_id"), weight="listings"
    )
    reason = F.expr("""
        CASE WHEN missing IS NOT NULL THEN 'incomplete'
             WHEN first_row_id < row_id THEN 'duplicate'
             WHEN outlying IS NOT NULL THEN 'out_of_range' END""")
    return (
        cast_fields_with_original(joined)
        .withColumns(
            {"missing": first_missing_field(), "outlying": first_out_of_range_field()}
        )
        .withColumn("reason", F.when(_is_malformed(raw), "malformed").otherwise(reason))
        .filter("reason IS NOT NULL")
        .selectExpr(
            "row_id",
            "reason",
            "CASE WHEN reason != 'duplicate' THEN coalesce(missing, outlying) END AS field_name",
            "CASE WHEN reason = 'duplicate' THEN first_row_id END AS duplicate_of",
            "original.*",
            *existing_columns(raw, [MALFORMED_TEXT_COLUMN]),
        )
    )
