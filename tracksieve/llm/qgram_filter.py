"""Find passages in texts within a maximum edit distance, using a q-gram filter and banded alignment.

By the q-gram lemma, a passage of m characters that occurs with at most k edits shares at least
m - q + 1 - kq of its q-grams with that occurrence, and they lie on at most k + 1 adjacent diagonals.
Diagonals are grouped into bands that overlap by that many, so some band contains the whole
alignment. Every band that reaches the q-gram count is aligned, so the filter has no false negatives.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd

from tracksieve.llm.arrays import to_code_points, concat_ranges, find_runs

_BLANK = ord(" ")
_HITS_AT_ONCE = 2**20
_ALIGNED_AT_ONCE = 2**16


@dataclass(frozen=True)
class MatchSettings:
    """Settings for fuzzy matching of benchmark items.

    Matching is case-insensitive, and each run of non-alphanumeric characters collapses to one
    space. An item is split into passages of ``passage_chars`` that start every ``stride``
    characters. A shorter item is a single passage, and one under ``min_chars`` is skipped as too
    generic. A passage matches if its edit distance is at most ``edit_percent`` of its length.
    """

    passage_chars: int = 64
    stride: int = 16
    min_chars: int = 32
    edit_percent: int = 10
    q: int = 8

    def __post_init__(self) -> None:
        if (
            self.least_shared(np.arange(self.min_chars, self.passage_chars + 1)).min()
            < 1
        ):
            raise ValueError(
                f"within this edit budget, a match may share no {self.q}-gram"
            )

    def edits(self, length: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum edit distance allowed for a passage of the given length."""
        return length * self.edit_percent // 100

    def least_shared(self, length: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams a match must share, by the q-gram lemma."""
        return length - self.q + 1 - self.edits(length) * self.q


@cache
def _build_case_fold_table() -> np.ndarray:
    chars = map(chr, range(sys.maxunicode + 1))
    return to_code_points(
        "".join(char.lower()[0] if char.isalnum() else " " for char in chars)
    )


def _normalize_and_concat(
    texts: Sequence[str], gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize the texts and concatenate them, with ``gap`` zeros of padding around each.

    Returns the code point array and the start and end offset of each text.
    """
    chars = _build_case_fold_table()[to_code_points((" " * gap).join(["", *texts, ""]))]
    gap_starts = np.cumsum([0, *(len(text) + gap for text in texts)])
    chars[gap_starts[:, None] + np.arange(gap)] = 0
    chars = chars[(chars != _BLANK) | (np.roll(chars, 1) > _BLANK)]
    chars = chars[(chars != _BLANK) | (np.roll(chars, -1) != 0)]
    gap_starts = np.flatnonzero(chars == 0)[::gap]
    return chars, gap_starts[:-1] + gap, gap_starts[1:]


def _qgram_hashes(chars: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions only add false hits, which alignment rejects."""
    hashes = np.zeros(max(len(chars) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += chars[offset : offset + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
    return hashes


class PassageIndex:
    """An inverted q-gram index over the passages of a set of benchmark items."""

    def __init__(self, items: Sequence[str], settings: MatchSettings) -> None:
        self._settings = settings
        # Half the band width. Padding this wide also stops an alignment crossing into the next text.
        self._step = settings.edits(settings.passage_chars) + 1
        self._characters, starts, ends = _normalize_and_concat(items, self._step)
        lengths = np.where(ends - starts >= settings.min_chars, ends - starts, 0)
        passage_lengths = np.minimum(lengths, settings.passage_chars)

        self.passage_counts = np.where(
            lengths, -(-(lengths - passage_lengths) // settings.stride) + 1, 0
        )
        self._items = np.repeat(np.arange(len(items)), self.passage_counts)
        offsets = (
            concat_ranges(np.zeros_like(starts), self.passage_counts) * settings.stride
        )
        self._starts = starts[self._items] + np.minimum(
            offsets, (lengths - passage_lengths)[self._items]
        )
        self._ends = self._starts + passage_lengths[self._items]

        qgram_counts = np.maximum(lengths - settings.q + 1, 0)
        positions = concat_ranges(starts, qgram_counts)
        self._least_shared = np.zeros(len(self._characters), np.int32)
        self._least_shared[positions] = np.repeat(
            settings.least_shared(passage_lengths), qgram_counts
        )
        self._fewest_shared = (
            int(self._least_shared[positions].min()) if len(positions) else 1
        )
        hashes = _qgram_hashes(self._characters, settings.q)[positions]
        order = np.argsort(hashes, kind="stable")
        self._places = positions[order]
        self._list_starts, self._list_lengths = find_runs(hashes[order])
        self._grams = pd.Index(hashes[order][self._list_starts])

    def _hits(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text positions and item positions of shared q-grams, in overlapping chunks."""
        qgram_ids = self._grams.get_indexer(_qgram_hashes(chars, self._settings.q))
        positions = np.flatnonzero(qgram_ids >= 0)
        qgram_ids = qgram_ids[positions]
        posting_counts = self._list_lengths[qgram_ids]
        for start, count in zip(
            *find_runs(np.cumsum(posting_counts) // _HITS_AT_ONCE), strict=True
        ):
            chunk = slice(
                start, start + count + self._settings.passage_chars + self._step
            )
            posting_indices = concat_ranges(
                self._list_starts[qgram_ids[chunk]], posting_counts[chunk]
            )
            yield np.repeat(positions[chunk], posting_counts[chunk]), self._places[
                posting_indices
            ]

    def _candidates(
        self, text_positions: np.ndarray, item_positions: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (passage, first diagonal of band) columns for pairs that share enough q-grams."""
        q, band_width = self._settings.q, 2 * self._step
        radix = len(self._characters) + self._settings.passage_chars
        for shift in (radix, radix + self._step):
            hits = np.sort(
                (text_positions - item_positions + shift) // band_width * radix
                + item_positions
            )
            # A passage can only contain n hits if n consecutive sorted hits fit within its length.
            window_ends = hits[self._fewest_shared - 1 :]
            first_hits = np.flatnonzero(
                window_ends - hits[: len(window_ends)]
                <= self._settings.passage_chars - q
            )
            bands, positions = np.divmod(hits[first_hits], radix)
            last_hits = first_hits + self._least_shared[positions] - 1
            hit_spans = np.where(
                last_hits < len(hits),
                hits[last_hits % len(hits)] - hits[first_hits],
                radix,
            )
            first_passages = np.searchsorted(self._ends, positions + hit_spans + q)
            counts = np.maximum(
                np.searchsorted(self._starts, positions, "right") - first_passages, 0
            )
            pairs = np.unique(
                np.repeat(bands, counts) * radix + concat_ranges(first_passages, counts)
            )
            candidates = np.stack([pairs % radix, pairs // radix * band_width - shift])
            for start in range(0, len(pairs), _ALIGNED_AT_ONCE):
                yield candidates[:, start : start + _ALIGNED_AT_ONCE]

    def _align(
        self, chars: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (passage, match midpoint, edit distance) rows for candidates within the edit limit.

        The alignment is vectorized across candidates and advances one passage character at a time.
        A match may start and end anywhere in its band.
        """
        band_offsets = np.arange(2 * self._step, dtype=np.int32)[:, None]
        costs = np.zeros((len(band_offsets), len(passages)), np.int32)
        num_aligned = 0
        while len(passages):
            positions = self._starts[passages] + num_aligned
            band_chars = chars.take(positions + diagonals + band_offsets, mode="clip")
            is_mismatch = band_chars != self._characters[positions]
            next_costs = costs + is_mismatch
            next_costs[:-1] = np.minimum(next_costs[:-1], costs[1:] + 1)
            costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
            num_aligned += 1
            lengths = self._ends[passages] - self._starts[passages]
            min_costs = costs.min(axis=0)
            within_limit = min_costs <= self._settings.edits(lengths)
            if (is_match := within_limit & (lengths == num_aligned)).any():
                midpoints = (
                    positions + diagonals + costs.argmin(axis=0) - num_aligned // 2
                )
                yield np.column_stack([passages, midpoints, min_costs])[is_match]
            if not (is_active := within_limit & (lengths > num_aligned)).all():
                passages = passages[is_active]
                diagonals = diagonals[is_active]
                costs = costs[:, is_active]

    def search(self, texts: Sequence[str]) -> pd.DataFrame:
        """Return the matching ``passages`` count and minimum ``edits`` per ``text`` and ``item`` index."""
        chars, _, ends = _normalize_and_concat(texts, self._step)
        match_batches = [np.zeros((0, 3), np.int64)]
        for text_positions, item_positions in self._hits(chars):
            for passages, diagonals in self._candidates(text_positions, item_positions):
                for matches in self._align(chars, passages, diagonals):
                    matches[:, 1] = np.searchsorted(ends, matches[:, 1])
                    match_batches.append(np.unique(matches, axis=0))
        matches_pdf = pd.DataFrame(
            np.concatenate(match_batches), columns=["passage", "text", "edits"]
        )
        return (
            matches_pdf.assign(item=self._items[matches_pdf["passage"]])
            .groupby(["text", "item"], as_index=False)
            .agg(passages=("passage", "nunique"), edits=("edits", "min"))
        )
