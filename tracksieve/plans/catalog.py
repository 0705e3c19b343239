"""Incremental updates that merge the update feed into the stored clean catalog."""

import logging
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksieve.operators.features import add_engineered_features
from tracksieve.operators.updates import catalog_rows, newest, valid_updates
from tracksieve.plans.ingest import standardized_handoff
from tracksieve.schema import FEED_SCHEMA
from tracksieve.session import materialize
from tracksieve.sources.files import list_files, read_parquet_files
from tracksieve.sources.published import PublishedTable
from tracksieve.sources.track_store import TrackStore

log = logging.getLogger(__name__)

BATCHES = 2


@dataclass(frozen=True)
class _MergeProgress:
    """Checkpoint of completed (``merged``) and in-progress (``begun``) feed files and versions.

    ``spans`` holds SQL predicates that select the unmerged rows of the in-progress files.
    """

    merged: dict[str, str] = field(default_factory=dict)
    begun: dict[str, str] = field(default_factory=dict)
    spans: list[str] = field(default_factory=list)


def _arrival_range_predicates(feed: DataFrame, num_batches: int) -> list[str]:
    """Build predicates for equal arrival-time ranges covering all rows. Nulls match the first."""
    min_ts, max_ts = feed.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    cutoffs = [
        min_ts + (max_ts - min_ts) * n / num_batches
        for n in range(1, num_batches)
        if min_ts != max_ts
    ]
    after_cutoffs = [
        f"(arrived_at > TIMESTAMP_NTZ '{cutoff.isoformat()}')" for cutoff in cutoffs
    ]
    bounds = zip(["true", *after_cutoffs], [*after_cutoffs, "false"], strict=True)
    return [f"{start} AND {end} IS NOT TRUE" for start, end in bounds]


def _merge_pending_ranges(
    catalog: TrackStore, progress: _MergeProgress
) -> _MergeProgress:
    """Merge each pending range, committing its data and the updated checkpoint together."""
    while progress.spans:
        predicate, *remaining = progress.spans
        batch = read_parquet_files(catalog.spark, progress.begun, FEED_SCHEMA).filter(
            predicate
        )
        log.info(
            "merging %d files, with %d more batches to go",
            len(progress.begun),
            len(remaining),
        )
        completed = _MergeProgress(progress.merged | progress.begun)
        progress = replace(progress, spans=remaining) if remaining else completed
        catalog.add(newest(valid_updates(batch)), asdict(progress))
    return progress


def update_catalog(
    raw: DataFrame, feed_path: str, catalog_path: str, num_batches: int = BATCHES
) -> TrackStore:
    """Create the catalog if it does not exist, then merge any unprocessed feed files.

    Progress is tracked per file, so late-arriving or rewritten files are merged regardless of their
    row timestamps. New files are split by arrival time into ``num_batches`` batches. Each batch is
    stored as a separate delta, and a restart resumes from the first uncommitted batch.
    """
    spark = raw.sparkSession
    catalog = TrackStore(spark, catalog_path)
    if not catalog.exists():
        catalog.create(catalog_rows(raw), asdict(_MergeProgress()))

    feed_files = list_files(spark, feed_path).items()
    progress = _MergeProgress(**catalog.note())
    if progress.begun.items() <= feed_files:
        progress = _merge_pending_ranges(catalog, progress)
    merged_files = progress.merged.items()
    if new_files := dict(sorted(feed_files - merged_files)):
        predicates = _arrival_range_predicates(
            read_parquet_files(spark, new_files, FEED_SCHEMA), num_batches
        )
        _merge_pending_ranges(
            catalog,
            _MergeProgress(
                dict(sorted(feed_files & merged_files)), new_files, predicates
            ),
        )
    catalog.compact()
    return catalog


def refresh_handoff(tracks: DataFrame, handoff_path: str) -> DataFrame:
    """Rebuild the handoff table from the catalog's current tracks and return it.

    The previous version stays readable until the new one is fully written.
    """
    handoff = PublishedTable(tracks.sparkSession, handoff_path)
    handoff.replace(standardized_handoff(add_engineered_features(materialize(tracks))))
    return handoff.read()
