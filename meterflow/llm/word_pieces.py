"""Byte-level subword tokenization by greedy longest match from left to right.

Each piece is packed into an integer that holds its bytes, its length and a word-start flag. Different words therefore
never share an encoding, and word boundaries can be recovered from a sequence of pieces.
"""

import numpy as np
import pyarrow as pa

from meterflow.llm.ragged import offsets_to_parent_indices, places_in, concat_ranges
from meterflow.llm.words import get_text_buffer

_MAX_PIECE_BYTES = 4
_SIZE_BIT, _FIRST_BIT = 32, 40

# Long words are split into chunks of this many bytes and encoded in parallel, which bounds the number of iterations.
_CHUNK_BYTES = 64

# Every byte, with and without the word-start flag. A vocabulary that includes these can encode any word.
SINGLE_BYTE_PIECES = np.array(
    [
        byte | 1 << _SIZE_BIT | first << _FIRST_BIT
        for first in (0, 1)
        for byte in range(256)
    ]
)


def count_pieces(
    words: pa.Array, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct multi-byte pieces in ``words`` and their counts, weighted by ``word_counts``."""
    windows, offsets = _windows(words)
    word_indices = offsets_to_parent_indices(offsets)
    remaining_bytes = offsets[word_indices + 1] - np.arange(len(word_indices))
    sizes = range(2, _MAX_PIECE_BYTES + 1)
    pieces = pa.array(
        np.concatenate(
            [_pieces(windows[remaining_bytes >= size], size) for size in sizes]
        )
    ).dictionary_encode()
    weights = np.concatenate(
        [word_counts[word_indices[remaining_bytes >= size]] for size in sizes]
    )
    return pieces.dictionary.to_numpy(), np.bincount(
        pieces.indices.to_numpy(), weights
    ).astype(np.int64)


def encode_words(
    words: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return piece indices into ``vocabulary``, which must include ``SINGLE_BYTE_PIECES``, and the per-word offsets."""
    windows, offsets = _windows(words)
    chunk_counts = -(-np.diff(offsets) // _CHUNK_BYTES)
    positions = np.repeat(offsets[:-1], chunk_counts) + _CHUNK_BYTES * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    ends = np.minimum(positions + _CHUNK_BYTES, np.repeat(offsets[1:], chunk_counts))
    piece_ids = np.full(len(windows), -1, np.int32)
    sizes = np.arange(1, _MAX_PIECE_BYTES + 1)[:, None]
    while len(positions):
        candidate_ids = places_in(
            vocabulary, _pieces(windows[positions], sizes).ravel()
        ).reshape(_MAX_PIECE_BYTES, -1)
        match_lengths = (
            sizes * ((candidate_ids >= 0) & (sizes <= ends - positions))
        ).max(axis=0, initial=1)
        piece_ids[positions] = candidate_ids[
            match_lengths - 1, np.arange(len(positions))
        ]
        positions += match_lengths
        positions, ends = positions[positions < ends], ends[positions < ends]
    starts = np.flatnonzero(piece_ids >= 0)
    return piece_ids[starts], np.searchsorted(starts, offsets)


def _windows(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the four-byte sliding window at each byte, packed with its word-start flag, and the word offsets."""
    data, offsets = get_text_buffer(words)
    windows = np.ndarray(
        len(data), "<u4", data + bytes(_MAX_PIECE_BYTES), strides=1
    ).astype(np.int64)
    windows[offsets[:-1]] |= 1 << _FIRST_BIT
    return windows, offsets


def _pieces(windows: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    return windows & (256**size - 1 | 1 << _FIRST_BIT) | size << _SIZE_BIT
