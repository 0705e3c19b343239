"""Record recovery for CSV files with possibly malformed quoting.

In file order, the next record is the shortest well-formed run of lines with as many fields as the
header. If there is none, one line is marked malformed and parsing resumes at the next.

This needs no sequential scan. Only a line with an odd number of quotes can start a multiline
record, and only the next such line can end it. Each span between two such lines is therefore
validated independently from per-line aggregates, and text is concatenated only for valid records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksieve.functions.parsing import parse_csv_fields
from tracksieve.operators.deliveries import (
    LINE_KEY,
    parse_header_layouts,
    parse_records,
)
from tracksieve.operators.groups import (
    join_lookup,
    with_row_numbers,
    with_running_totals,
)
from tracksieve.session import materialize


def _strip_carriage_return() -> Column:
    return F.regexp_replace("line_text", r"\r\z", "")


def _count_delimiters(column: str) -> Column:
    """Count the field delimiters in a text column, or return null if its quoting is invalid."""
    return (F.array_size(parse_csv_fields(column)) - 1).alias(column)


def _find_multiline_spans(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Find the spans between consecutive odd-quote lines that form a record, by ``stretch_no``.

    Each line is validated as an opening, inner or closing line by adding the quotes that adjacent
    lines would supply. Lines without quotes are valid inside any quoted field and are skipped.
    """
    quote, is_odd = F.lit('"'), F.col("odd") == 1
    delimiter_counts = (
        lines.filter((F.col("line_no") > 0) & F.contains("line_text", quote))
        .withColumn("odd", F.regexp_count("line_text", quote) % 2)
        .withColumn("opening", F.when(is_odd, F.concat("line_text", quote)))
        .withColumn("inner", F.when(~is_odd, F.concat(quote, "line_text", quote)))
        .withColumn(
            "closing", F.when(is_odd, F.concat(quote, _strip_carriage_return()))
        )
        .select(
            *LINE_KEY, "odd", *map(_count_delimiters, ("opening", "inner", "closing"))
        )
    )
    spans = (
        with_running_totals(delimiter_counts, ["file_id"], ["line_no"], ["odd"])
        .selectExpr(
            *LINE_KEY,
            "odd",
            """stack(2, odd_so_far, if(odd = 1, opening, `inner`),
                        if(odd = 1, odd_so_far - 1, NULL), closing) AS (stretch_no, commas)""",
        )
        .filter("stretch_no > 0")
        .groupBy("file_id", "stretch_no")
        .agg(
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            F.expr("sum(commas) + 1 AS fields"),
            F.expr("sum(odd) = 2 AND count(commas) = count(*) AS is_sound"),
        )
        .filter("is_sound")
    )
    header_widths = layouts.select("file_id", "width")
    spans_with_width = join_lookup(
        spans, header_widths, "file_id", salt=F.col("stretch_no")
    )
    return spans_with_width.filter("fields = width").select(
        "file_id", "stretch_no", "first_line", "last_line"
    )


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep every other span in a consecutive run, as a line cannot both end and start a record."""
    numbered_spans = with_row_numbers(spans, ["file_id"], ["stretch_no"]).withColumn(
        "chain", F.expr("struct(file_id, stretch_no - rank_no AS gaps)")
    )
    runs = (
        numbered_spans.groupBy("chain")
        .agg(F.min("stretch_no").alias("first_no"), F.count("*").alias("links"))
        .filter("links > 1")
    )
    spans_with_run = join_lookup(
        numbered_spans, runs, "chain", F.col("stretch_no"), weight="links"
    )
    return spans_with_run.filter("first_no IS NULL OR (stretch_no - first_no) % 2 = 0")


def recover_records(lines: DataFrame) -> DataFrame:
    """Reassemble numbered CSV lines into records and parse them with ``parse_records``.

    Every non-header line belongs to exactly one record, which spans ``line_count`` lines from
    ``line_no``. A malformed record is always one line, and keeps its ``original_text``.
    """
    layouts = materialize(
        parse_header_layouts(lines.withColumn("line_text", _strip_carriage_return()))
    )
    line_key = F.struct(*LINE_KEY).alias("line")
    span_lines = (
        _drop_overlapping_spans(_find_multiline_spans(lines, layouts))
        .withColumn("line_no", F.explode(F.sequence("first_line", "last_line")))
        .select(line_key, "first_line")
    )
    lines_with_span = join_lookup(lines.select("*", line_key), span_lines, "line")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    multiline_records = (
        lines_with_span.filter("first_line IS NOT NULL")
        .groupBy("file_id", "first_line")
        .agg(
            F.array_join(sorted_lines, "\n").alias("line_text"),
            F.count("*").alias("line_count"),
        )
        .withColumnRenamed("first_line", "line_no")
    )
    records = (
        lines_with_span.filter("first_line IS NULL AND line_no > 0")
        .selectExpr(*LINE_KEY, "line_text", "1L AS line_count")
        .unionByName(multiline_records)
        .withColumns(
            {"original_text": F.col("line_text"), "line_text": _strip_carriage_return()}
        )
    )
    parsed = parse_records(records, layouts).drop("line_text")
    return parsed.withColumn(
        "original_text", F.when(F.col("malformed"), F.col("original_text"))
    )
