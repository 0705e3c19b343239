"""Exact top-N leaderboard, maintained incrementally from changed tracks.

When a top track's score drops, another may need to replace it. The leaderboard is therefore backed
by a much larger shortlist of candidates, with the invariant that every track outside the shortlist
ranks below its last entry. Each batch compares only its own tracks against the shortlist. A full
scan is needed only when too few candidates remain to fill the leaderboard.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksieve.operators.ranking import most_engaging
from tracksieve.operators.updates import FETCH_ORDER, overlay
from tracksieve.rules import LIKED_POPULARITY_THRESHOLD, DEFAULT_TOP_N
from tracksieve.schema import TEXT_FIELDS
from tracksieve.sources.published import PublishedTable
from tracksieve.sources.track_store import TrackStore

log = logging.getLogger(__name__)

_DISPLAY_COLUMNS = (*TEXT_FIELDS, "popularity", "engagement_score")
TRACKED_COLUMNS = (*_DISPLAY_COLUMNS, *FETCH_ORDER)

_IS_LIKED_SQL = f"popularity > {LIKED_POPULARITY_THRESHOLD}"
# Version metadata marking an untruncated shortlist, which contains every liked track.
_UNTRUNCATED_KEY = "uncut"


@dataclass(frozen=True)
class Leaderboard:
    """Top liked tracks by engagement, published at ``list_path`` with state under ``work_path``."""

    list_path: str
    work_path: str
    length: int = DEFAULT_TOP_N
    shortlist_length: int = 2_000

    def absorb(self, updates: DataFrame, _batch_id: int) -> None:
        """Upsert current track records and refresh the ranking. Replaying the last batch is safe."""
        spark = updates.sparkSession
        track_store = TrackStore(spark, f"{self.work_path}/tracks")
        if track_store.exists():
            updates = track_store.add(updates)
        else:
            track_store.create(updates)
            updates = track_store.read()
        shortlist = PublishedTable(spark, f"{self.work_path}/shortlist")

        candidates, is_complete = _select_top_candidates(shortlist, updates)
        num_candidates = candidates.count()
        if num_candidates < self.length and not is_complete:
            log.info(
                "the shortlist is down to %d tracks; refilling it from all tracks",
                num_candidates,
            )
            candidates = track_store.read().filter(_IS_LIKED_SQL)
            is_complete = True
            num_candidates = candidates.count()

        note = (
            _UNTRUNCATED_KEY
            if is_complete and num_candidates <= self.shortlist_length
            else None
        )
        shortlist.replace(most_engaging(candidates, count=self.shortlist_length), note)
        top_tracks = shortlist.read().filter(f"rank_no <= {self.length}")
        PublishedTable(spark, self.list_path).replace(
            top_tracks.select("rank_no", *_DISPLAY_COLUMNS, "update_id")
        )
        track_store.compact()


def _select_top_candidates(
    shortlist: PublishedTable, updates: DataFrame
) -> tuple[DataFrame, bool]:
    """Return liked tracks guaranteed to outrank the rest, and whether they cover all liked tracks."""
    version = shortlist.current()
    if version is None:
        return updates.filter(_IS_LIKED_SQL), True
    shortlist_df = shortlist.read()
    liked_df = overlay(shortlist_df.drop("rank_no"), updates).filter(_IS_LIKED_SQL)
    if version.note == _UNTRUNCATED_KEY:
        return liked_df, True
    cutoff_row = shortlist_df.orderBy(F.desc("rank_no")).first()
    score = F.col("engagement_score")
    wins_tie = (score == cutoff_row.engagement_score) & (
        F.col("track_id") <= cutoff_row.track_id
    )
    return liked_df.filter((score > cutoff_row.engagement_score) | wins_tie), False
