"""T-occurrence search: find documents that appear in at least T of a query's posting lists.

Implements MergeSkip and DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering
Algorithms for Approximate String Searches" (ICDE 2008).
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

# Cost of a binary search probe relative to a heap operation, as calibrated in the paper.
_PROBE_COST = 0.0085


def merge_skip(
    posting_lists: Sequence[Sequence[int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(doc_id, count)`` for documents in at least ``threshold`` ascending posting lists.

    The lists are merged with a min-heap. If the smallest ID misses the threshold, no ID below the
    heap's ``threshold``-th entry can reach it either, so the preceding lists skip to that entry.
    """
    heap = [
        (postings[0], list_idx, 0)
        for list_idx, postings in enumerate(posting_lists)
        if postings
    ]
    heapify(heap)
    while len(heap) >= threshold:
        min_doc_id, popped = heap[0][0], []
        while heap and heap[0][0] == min_doc_id:
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            yield min_doc_id, len(popped)
            target = min_doc_id + 1
        else:
            popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, list_idx, pos in popped:
            postings = posting_lists[list_idx]
            pos = bisect_left(postings, target, pos)
            if pos < len(postings):
                heappush(heap, (postings[pos], list_idx, pos))


def divide_skip(
    posting_lists: Sequence[Sequence[int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield the same results as ``merge_skip`` without scanning the longest posting lists.

    With the L longest lists excluded, a match must appear in ``threshold - L`` of the rest. Only
    those candidates are probed in the long lists, stopping once the threshold is unreachable.
    """
    if len(posting_lists) < threshold:
        return
    sorted_lists = sorted(posting_lists, key=len)
    optimal_long_count = threshold / (
        _PROBE_COST * math.log2(len(sorted_lists[-1]) + 1) + 1
    )
    short_count = len(posting_lists) - min(threshold - 1, int(optimal_long_count))
    short_lists = sorted_lists[:short_count]
    long_lists = sorted_lists[short_count:]
    for doc_id, count in merge_skip(short_lists, threshold - len(long_lists)):
        max_count = count + len(long_lists)
        for postings in long_lists:
            pos = bisect_left(postings, doc_id)
            if pos == len(postings) or postings[pos] != doc_id:
                max_count -= 1
                if max_count < threshold:
                    break
        else:
            yield doc_id, max_count


class InvertedIndex:
    """Inverted index over shingle sets, queried at a Jaccard threshold given in percent.

    A set may omit shingles that are unique to it, but its size must still include them.
    """

    def __init__(
        self,
        shingle_sets: Sequence[np.ndarray],
        sizes: Sequence[int],
        threshold_percent: int,
    ) -> None:
        shingles = np.concatenate(shingle_sets)
        sort_order = np.argsort(shingles, kind="stable")
        self._shingles = shingles[sort_order]
        self._postings = np.repeat(
            np.arange(len(shingle_sets)), list(map(len, shingle_sets))
        )[sort_order].tolist()
        self._sizes = sizes
        self._smallest = min(sizes)
        self._percent = threshold_percent

    def _required_overlap(self, size: int, other_size: int) -> int:
        return -(-self._percent * (size + other_size) // (100 + self._percent))

    def similar(self, shingles: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
        """Yield the index and overlap of each set that meets the Jaccard threshold."""
        starts = np.searchsorted(self._shingles, shingles).tolist()
        ends = np.searchsorted(self._shingles, shingles, "right").tolist()
        posting_lists = [
            self._postings[start:end] for start, end in zip(starts, ends) if start < end
        ]
        min_candidate_size = max(self._smallest, -(-self._percent * size // 100))
        for set_idx, overlap in divide_skip(
            posting_lists, self._required_overlap(size, min_candidate_size)
        ):
            if overlap >= self._required_overlap(size, self._sizes[set_idx]):
                yield set_idx, overlap
