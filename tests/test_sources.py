"""Test that file round trips are lossless and failed writes never expose a partial table."""

import csv
import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from tests.helpers import assert_same_table, failing, get_file_mtimes
from tracksieve.operators.cleaning import clean
from tracksieve.sources import files
from tracksieve.sources.genre_table import GenrePartitionedTable
from tracksieve.sources.handoff import read_handoff
from tracksieve.sources.published import PublishedTable
from tracksieve.sources.synthetic import GENRES, generate_synthetic_catalog
from tracksieve.sources.tables import read_features


def write_csv(path: Path, header: list[str], rows: list[dict]) -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, header, extrasaction="ignore", lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


@pytest.mark.parametrize(
    "name",
    [
        "notes.txt",
        "year=2024/ledger.orc",
        "part-0.parquet",
        ".git/HEAD",
        "blue/sky.png",
    ],
)
def test_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("keep me")
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(FileExistsError, match="no earlier output"):
            files.overwrite_parquet(spark.range(3), str(path))
    assert (tmp_path / name).read_text() == "keep me"


def test_overwrites_partial_output_from_failed_write(spark, tmp_path):
    with pytest.raises(PySparkException, match="stopped"):
        files.overwrite_parquet(failing(spark.range(3)), f"{tmp_path}/table")
    (tmp_path / "table" / "part-0.parquet").write_text(
        "made up, to stand for a leftover"
    )
    assert files.overwrite_parquet(spark.range(3), f"{tmp_path}/table").count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["table"]


def test_published_table_is_unchanged_after_failed_replace(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    table.replace(table.read().union(spark.range(3, 5)))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(failing(spark.range(9)))
    assert_same_table(table.read(), spark.range(5))
    table.replace(spark.range(1), note="third")
    assert (table.current().number, table.current().note, table.read().count()) == (
        3,
        "third",
        1,
    )


def test_overwrites_and_reads_single_genre_partition(spark, odd, tmp_path):
    tracks = read_features(spark, odd)
    table = GenrePartitionedTable(spark, str(tmp_path))
    table.replace_all(tracks)
    mtimes_before = get_file_mtimes(tmp_path, "*.parquet")

    updated_df = tracks.where("track_genre = 'a/b' AND liked = 1")
    table.replace_genres(updated_df)
    replaced_files = (
        mtimes_before.items() - get_file_mtimes(tmp_path, "*.parquet").items()
    )
    assert len({path.parent for path, _ in replaced_files}) == 1
    assert_same_table(table.read_genre("a/b"), updated_df)
    assert_same_table(table.read_genre("Dub"), tracks.where("track_genre = 'Dub'"))
    assert_same_table(
        table.read(), tracks.where("NOT track_genre <=> 'a/b'").union(updated_df)
    )


def test_skewed_genre_partition_is_written_by_multiple_tasks(spark, tmp_path):
    tracks = spark.range(20_000, numPartitions=8).selectExpr(
        "id", "'hot' AS track_genre"
    )
    partition_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(partition_size_key, "20k")
    try:
        GenrePartitionedTable(spark, str(tmp_path)).replace_all(tracks)
    finally:
        spark.conf.unset(partition_size_key)
    assert len(list(tmp_path.rglob("*.parquet"))) >= 4


@pytest.mark.parametrize(
    ("dropped", "message"),
    [
        ("liked", "liked"),
        ("engagement_score", "engagement_score"),
        ("feat_x", "starts with feat_"),
    ],
)
def test_rejects_handoff_missing_required_columns(spark, tmp_path, dropped, message):
    handoff_df = spark.sql(
        "SELECT 1 AS liked, 0.5d AS engagement_score, 0.1d AS feat_x"
    )
    files.overwrite_parquet(handoff_df.drop(dropped), str(tmp_path))
    with pytest.raises(ValueError, match=message):
        read_handoff(spark, str(tmp_path))


def test_synthetic_catalog_has_expected_distributions(spark):
    tracks = clean(generate_synthetic_catalog(spark, 20_000)).toArrow().to_pandas()
    assert len(tracks) == tracks.track_id.nunique() == 20_000
    assert set(tracks.track_genre) == set(GENRES)
    expected_means = {
        "popularity": 39.8,
        "tempo": 120,
        "acousticness": 1 / 3,
        "speechiness": 0.1,
    }
    assert tracks[list(expected_means)].mean().to_dict() == pytest.approx(
        expected_means, rel=0.02
    )
    danceability_by_class = tracks.groupby(tracks.popularity > 60).danceability.mean()
    assert list(danceability_by_class) == pytest.approx([0.625, 0.705], abs=0.01)


def test_synthetic_tracks_depend_only_on_seed_and_row_id(spark):
    def head(num_tracks: int, seed: int) -> pa.Table:
        return (
            generate_synthetic_catalog(spark, num_tracks, seed)
            .where("row_id < 20")
            .toArrow()
        )

    assert head(20, seed=1) == head(500, seed=1) != head(20, seed=2)
