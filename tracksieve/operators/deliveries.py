"""Parsing and cleaning of delivered CSV files, each with its own header.

The input has one row per record: ``file_id``, ``line_no`` (0 is the header) and ``line_text``.
Records can be parsed in any partition, so one large file parallelizes as well as many small ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksieve.functions.parsing import parse_csv_fields
from tracksieve.functions.validity import is_complete, is_in_range
from tracksieve.operators.cleaning import cast_fields
from tracksieve.operators.groups import first_row_per_key, join_lookup
from tracksieve.schema import OPTIONAL_FIELDS, REQUIRED_FIELDS, TRACK_FIELDS

LINE_KEY = ("file_id", "line_no")

# When there are too many headers to broadcast, the join is salted by blocks of this many lines.
_LINES_PER_BLOCK = 10_000


def _in_header_sql(field: str) -> str:
    return f"coalesce(places[{TRACK_FIELDS.index(field)}] >= 0, false)"


def parse_header_layouts(lines: DataFrame) -> DataFrame:
    """Return each well-formed header's column count and track field indices (-1 if absent)."""
    indices_sql = ", ".join(
        f"int(array_position(names, '{field}')) - 1" for field in TRACK_FIELDS
    )
    return (
        lines.filter("line_no = 0")
        .distinct()
        .select("file_id", parse_csv_fields("line_text").alias("names"))
        .filter("names IS NOT NULL")
        .selectExpr(
            "file_id", "size(names) AS width", f"array({indices_sql}) AS places"
        )
    )


def parse_records(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Add ``malformed``, the typed track fields and the header indices (``places``) to each record.

    A record is malformed if it has invalid quoting, has a different field count than its header,
    or has no well-formed header. Its track fields are then null.
    """
    field_exprs = (
        f"CASE WHEN NOT malformed THEN get(fields, places[{i}]) END AS {field}"
        for i, field in enumerate(TRACK_FIELDS)
    )
    block_hash = F.expr(f"xxhash64(line_no DIV {_LINES_PER_BLOCK})")
    return cast_fields(
        join_lookup(lines, layouts, "file_id", salt=block_hash)
        .withColumn("fields", parse_csv_fields("line_text"))
        .selectExpr("*", "coalesce(array_size(fields) != width, true) AS malformed")
        .selectExpr(*lines.columns, "places", "malformed", *field_exprs)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate and parse the lines. Headers are kept so that files without records still appear."""
    lines = lines.select(*LINE_KEY, "line_text")
    return parse_records(lines.distinct(), parse_header_layouts(lines))


def records(parsed: DataFrame) -> DataFrame:
    """Return the typed records from ``parse_lines`` output, including malformed ones."""
    return parsed.filter("line_no != 0").select(*LINE_KEY, "malformed", *TRACK_FIELDS)


def malformed_records(parsed: DataFrame) -> DataFrame:
    """Return the malformed records from ``parse_lines`` output with their raw text."""
    return parsed.filter("line_no != 0 AND malformed").select(*LINE_KEY, "line_text")


def build_file_report(parsed: DataFrame) -> DataFrame:
    """Report record counts and missing columns for each file in ``parse_lines`` output."""

    def missing_fields(fields: Sequence[str]) -> Column:
        name_exprs = (
            f"if({_in_header_sql(field)}, NULL, '{field}')" for field in sorted(fields)
        )
        return F.expr(f"array_compact(array({', '.join(name_exprs)}))")

    is_record = F.expr("line_no != 0")
    return (
        parsed.groupBy("file_id", "places")
        .agg(
            F.count_if(is_record).alias("records"),
            F.count_if(is_record & F.col("malformed")).alias("malformed_records"),
            F.count_if(is_record & is_complete()).alias("complete_records"),
        )
        .withColumn("missing_required", missing_fields(REQUIRED_FIELDS))
        .withColumn("missing_optional", missing_fields(OPTIONAL_FIELDS))
        .drop("places")
    )


def clean_records(parsed: DataFrame) -> DataFrame:
    """Clean ``parse_lines`` output as one catalog, deduplicating to each track's first complete record.

    Records from files without a ``track_id`` column have no track key and are never deduplicated.
    """
    fallback_key_sql = (
        f"CASE WHEN NOT {_in_header_sql('track_id')} THEN struct(file_id, line_no) END"
    )
    complete = parsed.filter(F.expr("line_no != 0") & is_complete()).selectExpr(
        *LINE_KEY, *TRACK_FIELDS, f"{fallback_key_sql} AS own_key"
    )
    deduplicated = first_row_per_key(complete, ["track_id", "own_key"], LINE_KEY)
    return deduplicated.filter(is_in_range()).select(*LINE_KEY, *TRACK_FIELDS)


def with_outcomes(parsed: DataFrame) -> DataFrame:
    """Add an ``outcome`` column describing how ``clean_records`` handles each parsed record.

    Values are ``malformed``, ``incomplete``, ``duplicate``, ``out_of_range`` or ``clean``. Only
    deduplication candidates are joined, and only against IDs that occur more than once.
    """
    is_dedup_candidate = is_complete() & F.expr(_in_header_sql("track_id"))
    line_key = F.struct(*LINE_KEY)
    keyed = parsed.filter(is_dedup_candidate).withColumn(
        "track_key", F.expr("coalesce(track_id, '')")
    )
    duplicate_keys = (
        keyed.groupBy("track_key")
        .agg(F.min(line_key).alias("earliest"), F.count("*").alias("listings"))
        .filter("listings > 1")
    )
    outcome = (
        F.when(F.col("malformed"), "malformed")
        .when(~is_complete(), "incomplete")
        .when(F.col("earliest") < line_key, "duplicate")
        .when(~is_in_range(), "out_of_range")
        .otherwise("clean")
    )
    return (
        join_lookup(
            keyed, duplicate_keys, "track_key", F.xxhash64(*LINE_KEY), weight="listings"
        )
        .unionByName(parsed.filter(~is_dedup_candidate), allowMissingColumns=True)
        .select(*parsed.columns, outcome.alias("outcome"))
    )
