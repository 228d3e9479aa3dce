"""T-occurrence search using DivideSkip (Li, Lu and Lu, 2008) within one bounded block of sets.

A query set matches the sets that appear in at least T of its shingles' posting lists. The lists
are split by length. The short lists are merged with a heap that skips ahead (MergeSkip), and only
candidates that appear in enough of them are looked up in the long lists, using binary search.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from fareloom.llm.batches import lengths_to_offsets

# Cost of a binary search relative to merging; determines how many lists are treated as long.
_PROBE_COST = 0.0085


def link_similar_sets(
    sets: Sequence[np.ndarray], labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Cluster sets with Jaccard similarity >= `threshold`, giving each its cluster's minimum label.

    Sets that already share a label, initially or after an earlier merge, are not compared. A
    cluster of near-duplicates therefore costs about one search per member rather than one
    comparison per pair.
    """
    index = InvertedLists(sets)
    sizes = index.sizes
    shared_counts = index.shared_counts
    labels = labels.copy()
    ratio = threshold / (1 + threshold)
    for query in range(1, len(sets)):
        min_overlaps = -(
            -(sizes[:query] + sizes[query]) * ratio.numerator // ratio.denominator
        )
        is_candidate = (
            np.minimum(shared_counts[:query], shared_counts[query]) >= min_overlaps
        )
        while (is_candidate := is_candidate & (labels[:query] != labels[query])).any():
            match_id = next(index.partners(query, min_overlaps, is_candidate), None)
            if match_id is None:
                break
            min_label, max_label = sorted(labels[[match_id, query]])
            labels[labels == max_label] = min_label
            is_candidate[:match_id] = False
    return labels


class InvertedLists:
    """Inverted index mapping each shingle to the sorted ids of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(shingles) for shingles in sets])
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)
        _, list_ids, lengths = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        self.shared_counts = np.bincount(
            set_ids[lengths[list_ids] > 1], minlength=len(sets)
        )
        self._lists_of = np.split(list_ids, lengths_to_offsets(self.sizes)[1:-1])
        self._lengths = lengths
        self._starts = lengths_to_offsets(lengths)
        # Concatenated posting lists, with each entry encoded as list_id * len(sets) + set_id.
        self._entries = np.sort(list_ids * len(sets) + set_ids)
        self._members = memoryview(self._entries % len(sets))

    def partners(
        self, query: int, min_overlaps: np.ndarray, is_candidate: np.ndarray
    ) -> Iterator[int]:
        """Yield candidates that share at least `min_overlaps[candidate]` shingles with the query.

        Set ids are yielded in ascending order.
        """
        list_ids = self._lists_of[query]
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])][
            : self.shared_counts[query]
        ]
        min_count = int(min_overlaps[is_candidate].min())
        if len(list_ids) < min_count:
            return
        divisor = _PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1
        long_lists, short_lists = np.split(
            list_ids, [min(int(min_count / divisor), min_count - 1)]
        )
        for candidate, count in self._merge_skip(
            short_lists, min_count - len(long_lists), is_candidate.tobytes()
        ):
            remaining = min_overlaps[candidate] - count
            if remaining <= len(long_lists) and remaining <= self._probe(
                long_lists, candidate
            ):
                yield candidate

    def _merge_skip(
        self, list_ids: np.ndarray, min_count: int, is_candidate: bytes
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, count) for candidates that appear in at least `min_count` of the lists."""
        postings = self._members
        bounds = zip(
            self._starts[list_ids].tolist(),
            self._starts[list_ids + 1].tolist(),
            strict=True,
        )
        heap = sorted((postings[pos], pos, end) for pos, end in bounds)
        while len(heap) >= min_count:
            candidate, popped = heap[0][0], []
            while heap and heap[0][0] == candidate:
                popped.append(heapq.heappop(heap))
            if len(popped) >= min_count:
                if is_candidate[candidate : candidate + 1] == b"\x01":
                    yield candidate, len(popped)
                next_candidate = is_candidate.find(1, candidate + 1)
            else:
                # Ids below the new heap minimum appear only in the popped lists, too few to match.
                popped += [
                    heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))
                ]
                next_candidate = is_candidate.find(1, heap[0][0])
            if next_candidate < 0:
                return
            for _, pos, end in popped:
                if (pos := bisect_left(postings, next_candidate, pos, end)) < end:
                    heapq.heappush(heap, (postings[pos], pos, end))

    def _probe(self, list_ids: np.ndarray, candidate: int) -> int:
        """Count how many of the given posting lists contain the candidate."""
        search_keys = list_ids * len(self.sizes) + candidate
        entries = self._entries.take(
            self._entries.searchsorted(search_keys), mode="clip"
        )
        return np.count_nonzero(entries == search_keys)
