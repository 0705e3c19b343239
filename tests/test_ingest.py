"""Check the side effects of the ingest jobs: output files, audit metrics and logs."""

import logging
import math
import random
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests import odd_tables
from tests.helpers import assert_same_table, get_file_mtimes, run_sql
from tracksieve.operators.scaling import Scaling
from tracksieve.plans import ingest
from tracksieve.queries import features, features_sql, ingest_sql
from tracksieve.schema import OPTIONAL_FIELDS, TRACK_FIELDS
from tracksieve.sources.files import overwrite_parquet
from tracksieve.sources.handoff import read_handoff
from tracksieve.sources.published import PublishedTable
from tracksieve.sources.tables import read_table


def test_ingest_reports_audit_metrics_and_overwrites_handoff(
    spark, odd, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "tracksieve")
    handoff_path = f"{tmp_path}/handoff"
    overwrite_parquet(spark.range(5), handoff_path)
    PublishedTable(spark, handoff_path).replace(spark.range(6))
    raw_df = read_table(spark, odd, "raw_tracks")
    result = ingest.ingest_csv(spark, f"{tmp_path}/raw", handoff_path, raw_df)

    [audit] = run_sql(odd, ingest_sql.INGEST_AUDIT).to_pylist()
    zero_error_counts = {
        "malformed_rows": 0,
        "null_liked": 0,
        "null_energy": 0,
        "null_danceability": 0,
    }
    assert result.audit.asDict() == pytest.approx(audit | zero_error_counts)
    assert result.exported_rows == audit["clean_rows"]
    assert f"{audit['raw_rows']} raw rows, {audit['clean_rows']} clean" in caplog.text

    stored_scaling = Scaling.of_handoff(read_handoff(spark, handoff_path))
    for stats in run_sql(odd, features_sql.SCALER_STATS).to_pylist():
        if stats["std_dev"]:
            expected = [stats["mean_value"], stats["std_dev"]]
            assert stored_scaling.moments[stats["feature"]] == pytest.approx(expected)


def test_catalog_without_optional_columns_is_not_deduplicated(spark, tmp_path):
    track = odd_tables.make_track(random.Random(0))
    rows = [{"row_id": n, **track} for n in range(3)] + [
        {**track, "row_id": 9, "tempo": "0"}
    ]
    data_dir = odd_tables.write_table(tmp_path, "raw_tracks", rows)
    raw_df = read_table(spark, data_dir, "raw_tracks").drop(*OPTIONAL_FIELDS)

    result = ingest.ingest_table(raw_df, f"{tmp_path}/handoff")
    assert result.exported_rows == 3
    assert not set(OPTIONAL_FIELDS) & set(result.handoff.columns)
    assert (
        read_handoff(spark, f"{tmp_path}/handoff").select("track_id").distinct().count()
        == 3
    )
    rejected_rows = ingest.quarantine_rejects(
        raw_df, f"{tmp_path}/quarantine"
    ).collect()
    assert [(row.row_id, row.reason) for row in rejected_rows] == [(9, "out_of_range")]


@pytest.mark.parametrize("huge", [1e120, 1e200, 1.7e308])
def test_standardizes_extreme_values_without_overflow(spark, tmp_path, huge):
    rng = random.Random(0)
    tempos = enumerate(["100", "120", "140", repr(huge)])
    rows = [odd_tables.make_track(rng, row_id=n, tempo=tempo) for n, tempo in tempos]
    data_dir = odd_tables.write_table(tmp_path, "raw_tracks", rows)
    tempo_stats = (
        features.scaler_stats(spark, data_dir).filter("feature = 'tempo'").first()
    )
    assert math.isclose(tempo_stats.mean_value, huge / 4) and math.isclose(
        tempo_stats.std_dev, huge / 2
    )
    raw_df = read_table(spark, data_dir, "raw_tracks")
    handoff_df = ingest.ingest_table(raw_df, f"{tmp_path}/handoff").handoff
    assert sorted(row.feat_tempo for row in handoff_df.collect()) == pytest.approx(
        [-0.5] * 3 + [1.5]
    )


def write_export(path: Path, corrupt_templates: dict[int, str]) -> str:
    """Write a CSV of 1,000 synthetic records, corrupting those indexed in ``corrupt_templates``."""
    rng = random.Random(0)
    plain_fields = {"track_name": "Song", "artists": "Ana", "track_genre": "dub"}
    tracks = (odd_tables.make_track(rng, **plain_fields) for _ in range(1_000))
    lines = [",".join(track[name] for name in TRACK_FIELDS) for track in tracks]
    lines = [
        corrupt_templates.get(n, "{}").format(line, *line.split(",", 2))
        for n, line in enumerate(lines)
    ]
    path.write_text("\n".join([",".join(TRACK_FIELDS), *lines, ""]))
    return str(path)


@pytest.mark.parametrize(
    "damaged",
    [
        {10: '{1},"open,{3}'},
        {10: '{1},"open,{3}', 500: '{1},"well, quoted",{3}'},
        {10: "x," * 13 + '"120'},
    ],
    ids=["to the end", "to the next quote", "in the last column"],
)
def test_unclosed_quote_does_not_silently_drop_records(spark, tmp_path, damaged):
    raw_path = write_export(tmp_path / "raw.csv", damaged)
    handoff_path = f"{tmp_path}/handoff"
    audit = ingest.ingest_csv(spark, raw_path, handoff_path, multi_line=False).audit
    assert (audit.raw_rows, audit.clean_rows) == (1_000, 999)

    mtimes_before = get_file_mtimes(tmp_path / "handoff")
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="(?i)un(closed|escaped) quote"
    ):
        ingest.ingest_csv(spark, raw_path, handoff_path)
    assert get_file_mtimes(tmp_path / "handoff") == mtimes_before


def test_quarantine_preserves_raw_values(spark, odd, tmp_path):
    raw_df = read_table(spark, odd, "raw_tracks")
    quarantine_df = ingest.quarantine_rejects(raw_df, str(tmp_path))
    assert_same_table(
        quarantine_df.select("row_id", *TRACK_FIELDS),
        raw_df.join(quarantine_df, "row_id", "semi"),
    )


def test_malformed_records_are_quarantined_with_raw_text(spark, odd, tmp_path):
    lines_df = read_table(spark, odd, "track_lines")
    malformed_df = ingest.read_deliveries(lines_df, str(tmp_path)).filter("malformed")
    expected_df = lines_df.distinct().join(malformed_df, ["file_id", "line_no"], "semi")
    assert_same_table(spark.read.parquet(str(tmp_path)), expected_df)


def test_files_missing_required_columns_are_reported(spark, odd, tmp_path, caplog):
    lines_df = read_table(spark, odd, "track_lines")
    ingest.ingest_deliveries(lines_df, f"{tmp_path}/handoff", f"{tmp_path}/report")
    report_rows = spark.read.parquet(f"{tmp_path}/report").collect()
    assert {row.file_id for row in report_rows} == {7, 93, 97}
    assert "file 97 lacks tempo" in caplog.text
