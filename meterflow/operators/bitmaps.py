"""Bitmap comparison of two bounded blocks of sets within one task, to count links without emitting every pair."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ITEM_BATCH_SIZE = 4096


def compute_overlap_matrix(
    left: list[np.ndarray], right: list[np.ndarray]
) -> np.ndarray:
    """Compute the intersection size of every pair of left and right sets by multiplying their bitmap matrices."""
    common_items = np.intersect1d(np.concatenate(left), np.concatenate(right))
    overlaps = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common_items), _ITEM_BATCH_SIZE):
        items = common_items[start : start + _ITEM_BATCH_SIZE]
        overlaps += _build_bitmaps(left, items) @ _build_bitmaps(right, items).T
    return overlaps


def min_rank_per_component(adjacency: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Label the rows, then the columns, of a bipartite adjacency matrix with their connected component's minimum rank.

    :param ranks: a permutation that ranks the rows and columns together.
    """
    num_rows, labels = len(adjacency), ranks.copy()
    for row in np.flatnonzero(adjacency.any(axis=1)):
        should_merge = np.zeros(len(labels), bool)
        should_merge[labels[num_rows:][adjacency[row]]] = should_merge[labels[row]] = (
            True
        )
        labels[should_merge[labels]] = should_merge.argmax()
    return labels


def _build_bitmaps(sets: list[np.ndarray], items: np.ndarray) -> np.ndarray:
    flat_items = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    bitmaps = np.zeros((len(sets), len(items)), np.float32)
    in_batch = np.isin(flat_items, items)
    bitmaps[set_indices[in_batch], np.searchsorted(items, flat_items[in_batch])] = 1
    return bitmaps
