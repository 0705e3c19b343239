"""Check that catalog upserts give the same result regardless of batching, reruns or failures."""

from datetime import timedelta

import pytest
from pyspark.errors import PySparkException

from tests import odd_tables
from tests.helpers import assert_same_table, failing, get_file_mtimes, run_sql
from tracksieve.plans import catalog
from tracksieve.plans.catalog import refresh_handoff, update_catalog
from tracksieve.queries.updates_sql import REFRESH_FEATURE_HANDOFF, UPSERT_CATALOG
from tracksieve.sources.handoff import read_handoff
from tracksieve.sources.tables import read_table, table_path
from tracksieve.sources.track_store import TrackStore

MERGED_CATALOG_SQL = (
    f"SELECT * EXCLUDE (liked, engagement_score) FROM ({UPSERT_CATALOG})"
)


@pytest.fixture
def raw(spark, odd):
    return read_table(spark, odd, "raw_tracks")


@pytest.fixture
def added(monkeypatch):
    """Record the row count of each batch written by ``TrackStore.add``."""
    original_add, batch_sizes = TrackStore.add, []

    def add_and_count(self, tracks, note=None):
        stored_df = original_add(self, tracks, note)
        batch_sizes.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(TrackStore, "add", add_and_count)
    return batch_sizes


def test_merges_late_arriving_and_overwritten_files(odd, raw, tmp_path):
    rows = sorted(odd_tables.track_updates(), key=lambda row: row["arrived_at"])
    null_arrival_rows = [row | {"arrived_at": None} for row in rows[:30]]
    midpoint = len(rows) // 2
    for name, batch in (
        ("new [1]", rows[midpoint:]),
        ("old", rows[30:midpoint]),
        ("old", null_arrival_rows),
    ):
        odd_tables.write_parquet_file(
            tmp_path / "feed" / f"{name}.parquet", "track_updates", batch
        )
        store = update_catalog(raw, f"{tmp_path}/feed", f"{tmp_path}/catalog")
    assert_same_table(store.read(), run_sql(odd, MERGED_CATALOG_SQL))


def test_small_batch_does_not_rewrite_existing_files(raw, tmp_path, added):
    rows = odd_tables.track_updates()
    odd_tables.write_parquet_file(
        tmp_path / "feed" / "all.parquet", "track_updates", rows
    )
    store = update_catalog(raw, f"{tmp_path}/feed", f"{tmp_path}/catalog")
    mtimes_before = get_file_mtimes(tmp_path / "catalog")
    valid_id = store.read().filter("update_id IS NOT NULL").first().update_id
    row = next(row for row in rows if row["update_id"] == valid_id)

    added.clear()
    newer_row = row | {
        "update_id": -1,
        "fetched_at": row["fetched_at"] + timedelta(days=1),
    }
    odd_tables.write_parquet_file(
        tmp_path / "feed" / "one.parquet", "track_updates", [newer_row]
    )
    for _ in range(2):
        update_catalog(raw, f"{tmp_path}/feed", f"{tmp_path}/catalog")
    assert added == [1]
    assert mtimes_before.items() < get_file_mtimes(tmp_path / "catalog").items()
    assert store.read().filter("update_id = -1").first().track_id == row["track_id"]


def test_failed_refresh_preserves_previous_handoff(spark, odd, tmp_path, monkeypatch):
    tracks_df = spark.createDataFrame(run_sql(odd, MERGED_CATALOG_SQL))
    refresh_handoff(tracks_df.limit(3), str(tmp_path))
    refresh_handoff(tracks_df, str(tmp_path))
    monkeypatch.setattr(catalog, "standardized_handoff", failing)
    with pytest.raises(PySparkException, match="stopped"):
        refresh_handoff(tracks_df, str(tmp_path))
    assert_same_table(
        read_handoff(spark, str(tmp_path)), run_sql(odd, REFRESH_FEATURE_HANDOFF)
    )
