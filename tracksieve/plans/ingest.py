"""Ingest raw CSV into the cleaned, labelled and standardized handoff table used for training."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tracksieve.operators import deliveries
from tracksieve.operators.cleaning import (
    get_rejected_rows,
    select_clean_tracks,
    aggregate_listings,
)
from tracksieve.operators.features import add_engineered_features
from tracksieve.operators.groups import join_lookup
from tracksieve.operators.quality import cleaning_audit
from tracksieve.operators.recovery import recover_records
from tracksieve.operators.scaling import Scaling
from tracksieve.schema import (
    HANDOFF_COLUMNS,
    SCALED_FEATURES,
    TEXT_FIELDS,
    TRACK_FIELDS,
    existing_columns,
)
from tracksieve.session import materialize
from tracksieve.sources.csv_files import land_csv, read_catalog_records
from tracksieve.sources.files import overwrite_parquet, write_json_document
from tracksieve.sources.scratch import ScratchSpace
from tracksieve.sources.text_lines import read_lines

log = logging.getLogger(__name__)

_NULL_CHECK_COLUMNS = ("liked", "energy", "danceability")
_MAX_FILES_LOGGED = 20


@dataclass(frozen=True)
class IngestResult:
    """The written handoff table, its cleaning audit and the exported row count."""

    handoff: DataFrame
    audit: Row
    exported_rows: int


def standardized_handoff(tracks: DataFrame) -> DataFrame:
    """Fit and apply a scaler to the engineered features, then select the handoff columns."""
    scaled = Scaling.fit(tracks).apply(tracks)
    return scaled.select(existing_columns(scaled, HANDOFF_COLUMNS))


def ingest_table(raw: DataFrame, handoff_path: str) -> IngestResult:
    """Clean, audit, standardize and export a raw catalog, overwriting the handoff table.

    The raw rows are parsed and shuffled once. The audit, scaling and export steps each read only
    the columns they need from the materialized aggregate.
    """
    with ScratchSpace(raw.sparkSession) as scratch:
        aggregated = add_engineered_features(scratch.store(aggregate_listings(raw)))
        audit = cleaning_audit(aggregated, _NULL_CHECK_COLUMNS).first()
        _log_audit(audit)
        handoff = overwrite_parquet(
            standardized_handoff(select_clean_tracks(aggregated)), handoff_path
        )
    exported_rows = handoff.count()
    log.info("exported %d rows to %s", exported_rows, handoff_path)
    return IngestResult(handoff, audit, exported_rows)


def ingest_csv(
    spark: SparkSession,
    raw_path: str,
    handoff_path: str,
    source: DataFrame | None = None,
    multi_line: bool = True,
) -> IngestResult:
    """Ingest the CSV catalog at ``raw_path``, first landing ``source`` there if needed.

    Disable ``multi_line`` for very large files with no embedded newlines.
    """
    if source is not None:
        land_csv(source, raw_path)
    return ingest_table(read_catalog_records(spark, raw_path, multi_line), handoff_path)


def _log_audit(audit: Row) -> None:
    log.info(
        "%(raw_rows)d raw rows, %(clean_rows)d clean, %(dropped_rows)d dropped: "
        "%(incomplete_rows)d incomplete, %(duplicate_rows)d repeated, "
        "%(out_of_range_rows)d outliers",
        audit.asDict(),
    )
    if audit.malformed_rows:
        log.warning(
            "%d of the incomplete rows are malformed records", audit.malformed_rows
        )
    log.info("liked: %d (%.1f%%)", audit.liked_rows, audit.liked_pct or 0)
    log.info("not liked: %d (%.1f%%)", audit.not_liked_rows, audit.not_liked_pct or 0)
    for name in _NULL_CHECK_COLUMNS:
        log.info("nulls in %s: %d", name, audit[f"null_{name}"])


def quarantine_rejects(raw: DataFrame, quarantine_path: str) -> DataFrame:
    """Overwrite the quarantine table with the rows rejected by cleaning and return it."""
    return overwrite_parquet(get_rejected_rows(raw), quarantine_path)


def read_deliveries(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse delivered files into typed records; also quarantine malformed ones with their text."""
    parsed = materialize(deliveries.parse_lines(lines))
    overwrite_parquet(deliveries.malformed_records(parsed), quarantine_path)
    return deliveries.records(parsed)


def ingest_deliveries(
    lines: DataFrame, handoff_path: str, report_path: str
) -> DataFrame:
    """Ingest delivered files as one catalog, overwrite the handoff table and return it.

    Files missing a required column yield no tracks and are reported at ``report_path``.
    """
    parsed = materialize(deliveries.parse_lines(lines).drop("line_text"))
    invalid_files = deliveries.build_file_report(parsed).filter(
        "size(missing_required) > 0"
    )
    for file in overwrite_parquet(invalid_files, report_path).take(_MAX_FILES_LOGGED):
        missing_columns = ", ".join(file.missing_required)
        log.warning(
            "file %d lacks %s; see %s for all",
            file.file_id,
            missing_columns,
            report_path,
        )

    return _export_records(materialize(deliveries.clean_records(parsed)), handoff_path)


def _export_records(clean_records: DataFrame, handoff_path: str) -> DataFrame:
    tracks = add_engineered_features(clean_records)
    scaled = Scaling.fit(tracks).apply(tracks)
    columns = (
        *deliveries.LINE_KEY,
        *TEXT_FIELDS,
        "popularity",
        "liked",
        "engagement_score",
    )
    return overwrite_parquet(scaled.select(*columns, *SCALED_FEATURES), handoff_path)


def _count_outcomes(records: DataFrame) -> dict[str, int]:
    drop_reasons = ("incomplete", "duplicate", "out_of_range")
    counts = records.selectExpr(
        "coalesce(sum(line_count), 0) AS lines",
        "count(*) AS raw",
        f"count_if(outcome IN {drop_reasons}) AS dropped",
        *(
            f"count_if(outcome = '{name}') AS {name}"
            for name in (*drop_reasons, "malformed", "clean")
        ),
    )
    return counts.first().asDict()


def ingest_damaged(
    spark: SparkSession, csv_path: str, handoff_path: str, output_dir: str
) -> DataFrame:
    """Ingest CSV files with arbitrary headers and malformed quoting, accounting for every line.

    A quoting error invalidates only its own line, and quoted newlines are preserved. Clean records
    overwrite the handoff table. Writes ``records`` (each record with its outcome), ``quarantine``
    (the raw text of malformed records) and ``counts.json`` to ``output_dir``. Returns ``records``.
    """
    lines, files = read_lines(spark, csv_path)
    with ScratchSpace(spark) as scratch:
        parsed = scratch.store(recover_records(lines))
        malformed = parsed.filter("malformed").select(
            *deliveries.LINE_KEY, "original_text"
        )
        quarantined = join_lookup(malformed, files, "file_id", salt=F.col("line_no"))
        overwrite_parquet(quarantined, f"{output_dir}/quarantine")
        classified = deliveries.with_outcomes(parsed).selectExpr(
            "file_id", "line_no AS first_line", "line_count", "outcome", *TRACK_FIELDS
        )
        records = overwrite_parquet(classified, f"{output_dir}/records")

    counts = _count_outcomes(records)
    write_json_document(spark, f"{output_dir}/counts.json", counts)
    log.info(
        "%(raw)d raw: %(malformed)d malformed, %(dropped)d dropped, %(clean)d clean",
        counts,
    )
    clean_records = records.filter("outcome = 'clean'").withColumnRenamed(
        "first_line", "line_no"
    )
    _export_records(clean_records, handoff_path)
    return records
