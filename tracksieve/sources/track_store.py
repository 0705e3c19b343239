"""Merge-on-read table with one current row per track, where each batch writes only a delta."""

from dataclasses import dataclass
from itertools import count, takewhile
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tracksieve.operators.updates import newest
from tracksieve.sources.files import (
    read_json_document,
    overwrite_output,
    write_json_document,
)
from tracksieve.sources.published import TableVersion, PublishedTable

# Compact when the deltas reach this count or exceed this fraction of the base table's rows.
MAX_DELTAS = 50
_COMPACT_AT_SHARE = 0.5

_STAMP = "_delta.json"


def _delta_path(base: TableVersion, number: int) -> str:
    """Return a delta's path inside the base, hidden from base readers and replaced with the base."""
    return f"{base.path}/_deltas/{number}"


@dataclass(frozen=True)
class TrackStore:
    """A published base table plus one delta per later batch. Reads keep each track's latest fetch.

    Upserts are therefore idempotent and order-independent. A delta is visible only once its commit
    marker exists, so a crash leaves the last committed state readable. Requires a single writer.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether ``create`` has completed."""
        return PublishedTable(self.spark, self.path).current() is not None

    def create(self, tracks: DataFrame, note: Any = None) -> None:
        """Overwrite the store from one row per ``track_id``, with ``fetched_at`` and ``update_id``."""
        PublishedTable(self.spark, self.path).replace(tracks, note)

    def add(self, tracks: DataFrame, note: Any = None) -> DataFrame:
        """Commit a batch as a delta with ``note`` as JSON metadata, and return the stored rows."""
        base, commits = self._state()
        path = _delta_path(base, len(commits))
        overwrite_output(tracks.select(base.schema.names), path, "parquet")
        write_json_document(self.spark, f"{path}/{_STAMP}", {"note": note})
        return self.spark.read.schema(base.schema).parquet(path)

    def note(self) -> Any:
        """Return the metadata stored with the latest commit."""
        base, commits = self._state()
        return commits[-1]["note"] if commits else base.note

    def read(self) -> DataFrame:
        """Return the latest record for each track, including its fetch metadata."""
        base_df, deltas_df, num_deltas = self._tables()
        if not num_deltas:
            return base_df
        # A record already compacted into the base may be newer than a late-arriving one.
        updated_ids = deltas_df.select("track_id").distinct()
        compacted_df = base_df.filter("update_id IS NOT NULL").join(
            updated_ids, "track_id", "semi"
        )
        latest_df = newest(deltas_df.unionByName(compacted_df))
        return base_df.join(updated_ids, "track_id", "anti").unionByName(latest_df)

    def compact(self, max_delta_ratio: float = _COMPACT_AT_SHARE) -> bool:
        """Merge deltas into the base if a count or size threshold is hit; return True if merged."""
        base_df, deltas_df, num_deltas = self._tables()
        should_compact = (
            num_deltas >= MAX_DELTAS
            or deltas_df.count() > max_delta_ratio * base_df.count()
        )
        if should_compact:
            self.create(self.read(), self.note())
        return should_compact

    def _state(self) -> tuple[TableVersion, list[dict]]:
        base = PublishedTable(self.spark, self.path).current()
        if base is None:
            raise FileNotFoundError(f"no tracks are stored at {self.path}")
        commits = (
            read_json_document(self.spark, f"{_delta_path(base, n)}/{_STAMP}")
            for n in count()
        )
        return base, list(takewhile(bool, commits))

    def _tables(self) -> tuple[DataFrame, DataFrame, int]:
        base, commits = self._state()
        delta_paths = [_delta_path(base, number) for number in range(len(commits))]
        reader = self.spark.read.schema(base.schema)
        return reader.parquet(base.path), reader.parquet(*delta_paths), len(delta_paths)
