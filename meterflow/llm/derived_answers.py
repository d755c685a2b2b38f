"""Compute pairwise Jaccard similarity between two chunks of similar sets, each delta-encoded against a leader set.

A chunk stores its leader's tokens and, for each member, the tokens ``removed`` and ``added`` relative to the leader.
The intersection sizes between one chunk's leader and all members of the other are computed once. Each member's
intersection sizes are then derived incrementally by looking up only the few tokens in its delta.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from meterflow.llm.ragged import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sums,
)
from meterflow.operators.bitmaps import min_rank_per_component

NODE_SCHEMA = "struct<is_fringe: boolean, key: long>"
LINK_SUMMARY_SCHEMA = (
    f"set_id long, n_links long, node {NODE_SCHEMA}, anchor {NODE_SCHEMA}"
)


class Chunk:
    """The members of a chunk, with an inverted index of their deltas from the leader."""

    def __init__(self, leader: pa.Array, members: pa.StructArray):
        self.leader = leader.to_numpy()
        self.members = members
        self.sizes, self.weights = (
            members.field(name).to_numpy() for name in ("size", "weight")
        )
        removed, removed_offsets = from_list_array(members.field("removed"))
        added, added_offsets = from_list_array(members.field("added"))
        member_indices = np.concatenate(
            [
                offsets_to_parent_indices(removed_offsets),
                offsets_to_parent_indices(added_offsets),
            ]
        )
        member_order = np.argsort(member_indices, kind="stable")
        self.offsets = removed_offsets + added_offsets
        self.tokens = np.concatenate([removed, added])[member_order]
        self.signs = np.repeat([-1, 1], [len(removed), len(added)])[member_order]
        token_order = np.argsort(self.tokens)
        self._listed, self._holders, self._signs = (
            x[token_order]
            for x in (self.tokens, member_indices[member_order], self.signs)
        )

    def overlaps(
        self, tokens: np.ndarray, signs: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each token list, yield its intersection size with every member, weighting each token by its sign."""
        leader_overlaps = segment_sums(signs * np.isin(tokens, self.leader), offsets)
        starts = np.searchsorted(self._listed, tokens)
        lengths = np.searchsorted(self._listed, tokens, "right") - starts
        for leader_overlap, token_slice in zip(
            leader_overlaps, map(slice, offsets[:-1], offsets[1:])
        ):
            posting_indices = concat_ranges(starts[token_slice], lengths[token_slice])
            deltas = self._signs[posting_indices] * np.repeat(
                signs[token_slice], lengths[token_slice]
            )
            yield leader_overlap + np.bincount(
                self._holders[posting_indices], deltas, len(self.sizes)
            )


def compute_link_matrix(
    left: Chunk, right: Chunk, threshold_percent: int
) -> np.ndarray:
    """Return a boolean matrix of the (left, right) member pairs with Jaccard similarity of at least ``threshold_percent``."""
    [leader_overlaps] = right.overlaps(
        left.leader,
        np.ones(len(left.leader), int),
        lengths_to_offsets([len(left.leader)]),
    )
    link_matrix = np.empty((len(left.sizes), len(right.sizes)), bool)
    for member_index, overlap_deltas in enumerate(
        right.overlaps(left.tokens, left.signs, left.offsets)
    ):
        link_matrix[member_index] = (100 + threshold_percent) * (
            leader_overlaps + overlap_deltas
        ) >= threshold_percent * (left.sizes[member_index] + right.sizes)
    return link_matrix


def summarize_chunk_links(
    chunk_pairs: pa.RecordBatch, threshold_percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per linked member of each chunk pair, regardless of how many links the member has in that pair.

    ``n_links`` counts the documents its neighbours represent. ``anchor`` is the minimum node in its connected component.
    """
    for row in range(len(chunk_pairs)):
        left, right = (
            Chunk(*(field.values for field in chunk_pairs[side][row].values()))
            for side in ("left", "right")
        )
        link_matrix = compute_link_matrix(left, right, threshold_percent)
        is_same_chunk = chunk_pairs["is_same"][row].as_py()
        if is_same_chunk:
            np.fill_diagonal(link_matrix, False)
        link_counts = np.concatenate(
            [
                link_matrix @ right.weights,
                left.weights @ link_matrix * (not is_same_chunk),
            ]
        )
        if is_same_chunk:
            np.fill_diagonal(link_matrix, True)
        set_ids, nodes = (
            pa.concat_arrays([left.members.field(name), right.members.field(name)])
            for name in ("set_id", "node")
        )
        node_order = np.lexsort(
            [np.asarray(nodes.field(name)) for name in ("key", "is_fringe")]
        )
        anchors = nodes.take(
            node_order[min_rank_per_component(link_matrix, np.argsort(node_order))]
        )
        yield pa.record_batch(
            {
                "set_id": set_ids,
                "n_links": link_counts,
                "node": nodes,
                "anchor": anchors,
            }
        ).filter(link_counts > 0)
