"""Test that streams match batch results regardless of arrival order, batching and restarts."""

import logging
import os
import random
import re
import time
from datetime import timedelta
from pathlib import Path

import pytest

from tests import odd_tables
from tests.helpers import assert_same_table, get_physical_plan, run_sql
from tracksieve.queries import streams_sql
from tracksieve.queries.shared_sql import FEED_CTES
from tracksieve.schema import FEED_SCHEMA
from tracksieve.session import create_small_dataframe
from tracksieve.sources import track_store
from tracksieve.sources.published import PublishedTable
from tracksieve.sources.tables import read_features
from tracksieve.streaming import feed
from tracksieve.streaming.handoff import start_hypothesis_tests
from tracksieve.streaming.leaderboard import Leaderboard
from tracksieve.streaming.runtime import StreamJobConfig

TRACK_SCHEMA = """track_id string, track_name string, artists string, track_genre string,
             popularity int, engagement_score double, fetched_at timestamp_ntz, update_id long"""


def delete_last_commit(job: StreamJobConfig) -> None:
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    commits_dir = Path(job.output, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_with_restart(
    spark, base_dir: Path, table_name: str, start_query
) -> StreamJobConfig:
    """Stream a table in random order as three files, simulating a crash after the first.

    Each file's mtime is a month earlier than the previous one's, as can happen in a backfill.
    """
    rows = getattr(odd_tables, table_name)()
    random.Random(0).shuffle(rows)
    job = StreamJobConfig(
        spark, f"{base_dir}/source", f"{base_dir}/output", files_per_batch=1
    )

    def write_and_process(*parts: int) -> None:
        for part in parts:
            path = base_dir / "source" / f"part {part}+%.parquet"
            odd_tables.write_parquet_file(path, table_name, rows[part::3])
            os.utime(path, (0, time.time() - timedelta(days=30 * part).total_seconds()))
        start_query(job).awaitTermination()

    write_and_process(0)
    delete_last_commit(job)
    write_and_process(1, 2)
    return job


def test_updates_are_accepted_or_quarantined_exactly_once(spark, odd, tmp_path):
    job = run_with_restart(spark, tmp_path, "track_updates", feed.start_ingest)
    assert_same_table(
        feed.read_accepted_updates(job), run_sql(odd, streams_sql.STREAM_INGEST_UPDATES)
    )
    invalid_sql = f"WITH {FEED_CTES} SELECT DISTINCT * FROM track_updates ANTI JOIN valid USING (update_id)"
    assert_same_table(
        feed.read_quarantined_updates(job).drop("field_name"), run_sql(odd, invalid_sql)
    )


def test_hot_key_is_aggregated_before_shuffle_without_python_udfs(
    spark, tmp_path, capsys
):
    timestamp = odd_tables.FEED_START
    update = odd_tables.make_track(
        random.Random(0), update_id=1, fetched_at=timestamp, arrived_at=timestamp
    )
    odd_tables.write_parquet_file(
        tmp_path / "source" / "0.parquet", "track_updates", [update] * 5_000
    )
    job = StreamJobConfig(spark, f"{tmp_path}/source", f"{tmp_path}/output")
    batches = []
    query = job.on_new_rows(
        FEED_SCHEMA,
        "update_id",
        lambda df, _: batches.append((get_physical_plan(df), df.count())),
    )
    query.awaitTermination()
    query.explain()
    [(batch_plan, count)] = batches
    assert count == 1
    for plan in (batch_plan, capsys.readouterr().out):
        assert re.search(r"Exchange .*\n.*partial_count", plan)
        assert not re.search("Python|Arrow|Pandas", plan)


def test_partially_written_batch_is_not_read(spark, tmp_path):
    job = StreamJobConfig(spark, f"{tmp_path}/source", str(tmp_path))
    schema = spark.range(0).schema
    assert job.read_appended(schema).isEmpty()
    job.append(spark.range(2), 9)
    job.append(spark.range(2, 5), 10)
    (tmp_path / "table" / "batch=10" / "_SUCCESS").unlink()
    assert_same_table(job.read_appended(schema), spark.range(2))
    job.append(spark.range(2, 5), 10)
    assert_same_table(job.read_appended(schema), spark.range(5))


def test_top_tracks_match_batch_query(spark, odd, tmp_path):
    job = run_with_restart(spark, tmp_path, "track_updates", feed.start_top_list)
    assert_same_table(job.read_published(), run_sql(odd, streams_sql.STREAM_TOP_TRACKS))


def test_daily_audit_matches_batch_query(spark, odd, tmp_path):
    job = run_with_restart(spark, tmp_path, "track_updates", feed.start_daily_audit)
    assert_same_table(
        job.read_published(), run_sql(odd, streams_sql.STREAM_DAILY_AUDIT)
    )


def test_hypothesis_tests_match_batch_query(spark, odd, tmp_path):
    schema = read_features(spark, odd).schema
    conf_before = spark.conf.getAll
    job = run_with_restart(
        spark,
        tmp_path,
        "track_features",
        lambda job: start_hypothesis_tests(job, schema),
    )
    assert_same_table(
        job.read_published(), run_sql(odd, streams_sql.STREAM_HYPOTHESIS_TESTS)
    )
    assert spark.conf.getAll == conf_before


@pytest.mark.usefixtures("many_tasks")
def test_leaderboard_refills_exhausted_shortlist(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "tracksieve")
    leaderboard = Leaderboard(
        f"{tmp_path}/list", f"{tmp_path}/work", length=2, shortlist_length=4
    )
    # (batch ID, new popularity by track, whether a refill is expected). Batch 2 is replayed.
    batches = [
        (
            0,
            {"a": 99, "b": 98, "c": 90, "d": 80, "e": 80, "f": 75, "g": 70, "h": 10},
            False,
        ),
        (1, {"a": 61, "c": 80, "h": 79}, False),
        (2, {"b": 5, "c": 62}, True),
        (2, {"b": 5, "c": 62}, False),
        (3, {}, False),
        (4, dict.fromkeys("cdefgh", 0), True),
        (5, {"i": 61}, False),
    ]
    latest_popularity = {}
    for batch_id, updates, expect_refill in batches:
        fetched_at = odd_tables.FEED_START + timedelta(days=batch_id)
        rows = [
            (key, key, None, None, n, n / 100, fetched_at, batch_id)
            for key, n in updates.items()
        ]
        caplog.clear()
        leaderboard.absorb(create_small_dataframe(spark, rows, TRACK_SCHEMA), batch_id)

        latest_popularity |= updates
        liked = sorted(
            (-popularity, key)
            for key, popularity in latest_popularity.items()
            if popularity > 60
        )
        published_rows = sorted(
            PublishedTable(spark, leaderboard.list_path).read().collect()
        )
        assert [row.track_id for row in published_rows] == [key for _, key in liked[:2]]
        assert ("refilling" in caplog.text) == expect_refill


def test_leaderboard_state_does_not_grow_with_batch_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(track_store, "MAX_DELTAS", 1)
    leaderboard = Leaderboard(f"{tmp_path}/list", f"{tmp_path}/work")
    marker_counts = []
    for batch_id in range(6):
        row = ("a", "a", None, None, 70, 0.7, odd_tables.FEED_START, batch_id)
        leaderboard.absorb(create_small_dataframe(spark, [row], TRACK_SCHEMA), batch_id)
        marker_counts.append(len(list((tmp_path / "work").rglob("_SUCCESS"))))
    assert marker_counts[2:] == [marker_counts[2]] * 4
    assert (
        track_store.TrackStore(spark, f"{tmp_path}/work/tracks")
        .read()
        .first()
        .update_id
        == 5
    )
