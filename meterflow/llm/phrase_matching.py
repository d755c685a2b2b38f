"""Vectorized phrase matching by intersecting the posting lists of one index segment."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from meterflow.llm.ragged import (
    offsets_to_parent_indices,
    slice_by_weight,
    concat_ranges,
)
from meterflow.llm.words import TokenizedTexts

# Limit the number of phrases and candidate positions processed at once to bound task memory.
_PHRASE_BATCH_SIZE = 50_000
_CANDIDATE_BATCH_SIZE = 500_000

_SENTINEL_DISTANCE = 1 << 40


class Windows(NamedTuple):
    """Query phrases, as windows over the items' words defined by ``starts`` and ``lengths``."""

    words: TokenizedTexts
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


class Spans(NamedTuple):
    """Half-open position ranges in a segment that match an item's phrases."""

    items: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    is_exact: np.ndarray


class Postings:
    """A segment's posting lists, sorted by position, and the start positions of its documents."""

    def __init__(
        self, positions: np.ndarray, offsets: np.ndarray, doc_starts: np.ndarray
    ):
        self.positions = positions.astype(np.int64)
        self.offsets = offsets
        self.lengths = np.diff(offsets)
        self._doc_starts = doc_starts
        # Space the lists far apart in one sorted array, so a search that overruns its list gives an out-of-range value.
        self._keys = np.concatenate(
            [
                [-_SENTINEL_DISTANCE],
                offsets_to_parent_indices(offsets) * _SENTINEL_DISTANCE + positions,
                [len(offsets) * _SENTINEL_DISTANCE],
            ]
        )

    def at_or_after(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        nearest = (
            self._keys[
                np.searchsorted(self._keys, list_ids * _SENTINEL_DISTANCE + positions)
            ]
            - list_ids * _SENTINEL_DISTANCE
        )
        return np.minimum(nearest, _SENTINEL_DISTANCE // 4)

    def at_or_before(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        nearest = (
            self._keys[
                np.searchsorted(
                    self._keys, list_ids * _SENTINEL_DISTANCE + positions, "right"
                )
                - 1
            ]
            - list_ids * _SENTINEL_DISTANCE
        )
        return np.maximum(nearest, -_SENTINEL_DISTANCE // 4)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._doc_starts, positions, "right") - 1


def build_windows(items: TokenizedTexts, size: int) -> Windows:
    """Return all sliding windows of ``size`` words for each item. A shorter, non-empty item is a single window."""
    counts = np.maximum(items.counts - size + 1, items.counts > 0)
    item_indices = np.repeat(np.arange(len(counts)), counts)
    columns = (
        item_indices,
        concat_ranges(items.offsets[:-1], counts),
        np.minimum(items.counts, size)[item_indices],
    )
    return Windows(items, *(column.astype(np.int32) for column in columns))


def match_windows(
    postings: Postings, list_ids: np.ndarray, windows: Windows, slop: int
) -> Spans:
    """Find occurrences of the windows in a segment, allowing up to ``slop`` intervening words.

    Only minimal occurrences count, i.e. those that contain no shorter occurrence of the same window.

    :param list_ids: the posting list index of each term in the items' vocabulary, or -1 if the term is absent.
    """
    matches = [Spans(*np.zeros((3, 0), np.int64), np.zeros(0, bool))]
    for items, phrases in _iter_candidate_phrases(list_ids, windows):
        by_rarity = np.argsort(postings.lengths[phrases], axis=1)
        for batch in slice_by_weight(
            postings.lengths[phrases].min(axis=1), _CANDIDATE_BATCH_SIZE
        ):
            phrase_ids, anchors = _intersect_postings(
                postings, phrases[batch], by_rarity[batch], slop
            )
            first, last = _find_minimal_spans(
                postings,
                phrases[batch][phrase_ids],
                by_rarity[batch][phrase_ids, 0],
                anchors,
            )
            n_extra = last - first + 1 - phrases.shape[1]
            is_match = (n_extra <= slop) & (
                postings.document_at(first) == postings.document_at(last)
            )
            matches.append(
                _merge_overlapping_spans(
                    Spans(
                        items[batch][phrase_ids[is_match]],
                        first[is_match],
                        last[is_match] + 1,
                        n_extra[is_match] == 0,
                    )
                )
            )
    return Spans(*map(np.concatenate, zip(*matches)))


def _iter_candidate_phrases(
    list_ids: np.ndarray, windows: Windows
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length windows whose words all occur in the segment.

    Each batch is a pair of item indices and posting list ids, with one row per window.
    """
    word_list_ids = list_ids.astype(np.int64)[windows.words.ids]
    missing_cumsum = np.append(0, np.cumsum(word_list_ids < 0))
    is_candidate = (
        missing_cumsum[windows.starts + windows.lengths]
        == missing_cumsum[windows.starts]
    )
    for length in np.unique(windows.lengths[is_candidate]):
        window_ids = np.flatnonzero(is_candidate & (windows.lengths == length))
        for batch in np.array_split(
            window_ids, len(window_ids) // _PHRASE_BATCH_SIZE + 1
        ):
            yield windows.items[batch], word_list_ids[
                windows.starts[batch, None] + np.arange(length)
            ]


def _intersect_postings(
    postings: Postings, phrases: np.ndarray, by_rarity: np.ndarray, slop: int
) -> tuple[np.ndarray, ...]:
    """Return the phrase ids and rarest-word positions where every other word is within ``slop`` of its offset."""
    rarest = phrases[np.arange(len(phrases)), by_rarity[:, 0]]
    phrase_ids = np.repeat(np.arange(len(phrases)), postings.lengths[rarest])
    starts = (
        postings.positions[
            concat_ranges(postings.offsets[rarest], postings.lengths[rarest])
        ]
        - by_rarity[phrase_ids, 0]
    )
    for offsets in by_rarity.T[1:]:
        expected = starts + offsets[phrase_ids]
        within_slop = (
            postings.at_or_after(
                phrases[phrase_ids, offsets[phrase_ids]], expected - slop
            )
            <= expected + slop
        )
        phrase_ids = phrase_ids[within_slop]
        starts = starts[within_slop]
    return phrase_ids, starts + by_rarity[phrase_ids, 0]


def _find_minimal_spans(
    postings: Postings, phrases: np.ndarray, offsets: np.ndarray, anchors: np.ndarray
) -> tuple:
    """Return the first and last positions of a minimal in-order occurrence of each phrase, given one anchor word.

    If there is no occurrence, the two positions are far apart.
    """

    def scan_forward(
        positions: np.ndarray, from_offsets: np.ndarray | int
    ) -> np.ndarray:
        for offset, list_ids in enumerate(phrases.T):
            positions = np.where(
                offset > from_offsets,
                postings.at_or_after(list_ids, positions + 1),
                positions,
            )
        return positions

    first = scan_forward(anchors, offsets)
    for list_ids in phrases.T[-2::-1]:
        first = postings.at_or_before(list_ids, first - 1)
    return first, scan_forward(first, 0)


def _merge_overlapping_spans(spans: Spans) -> Spans:
    """Merge overlapping spans per item, keeping exact and inexact matches separate."""
    group_keys = (2 * spans.items.astype(np.int64) + spans.is_exact) << 32
    order = np.argsort(group_keys + spans.starts)
    group_keys, (items, starts, ends, is_exact) = group_keys[order], (
        column[order] for column in spans
    )
    running_max_end = np.maximum.accumulate(group_keys + ends)
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = (group_keys + starts)[1:] >= running_max_end[:-1]
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    return Spans(
        items[is_first],
        starts[is_first],
        (running_max_end - group_keys)[is_last],
        is_exact[is_first],
    )
