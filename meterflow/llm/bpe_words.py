"""Vectorised pre-tokenization for byte-level BPE: split a batch of texts into the words matched by ``SPLIT_PATTERN``."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterflow.llm.words import TokenizedTexts, split_bytes, get_text_buffer

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LETTER, _NUMBER, _SPACE = 1, 2, 3


def build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class: letter, number, whitespace, or 0 for anything else."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    # Surrogates aren't valid characters, and the regex doesn't treat the four information separators as whitespace.
    code_points[0xD800:0xE000] = code_points[0x1C:0x20] = 0
    characters = split_bytes(
        code_points.tobytes().decode("utf-32-le").encode(), _byte_offsets(code_points)
    ).cast(pa.large_string())
    masks = (
        predicate(characters)
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    )
    return np.select(
        [np.asarray(mask) for mask in masks], [_LETTER, _NUMBER, _SPACE]
    ).astype(np.uint8)


def split_for_bpe(texts: pa.Array, class_lookup: np.ndarray) -> TokenizedTexts:
    """Split texts into words as ``SPLIT_PATTERN`` does. Every byte is assigned to a word, including invalid UTF-8."""
    data, text_offsets = get_text_buffer(texts)
    code_points = np.frombuffer(
        data.decode("utf-8", "surrogateescape").encode("utf-32-le", "surrogatepass"),
        "<u4",
    )
    byte_offsets = _byte_offsets(code_points)
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[np.searchsorted(byte_offsets, text_offsets.astype(np.int32))] = (
        True
    )

    char_classes = class_lookup[code_points]
    is_word_start = is_text_boundary.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split the last whitespace character before a word off its run, and attach it to the word if it is a space.
    precedes_word = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_word_start[1:-1] &= ~(precedes_word & (code_points[:-1] == ord(" ")))
    is_word_start[:-2] |= precedes_word
    _split_contractions(code_points, is_word_start, is_text_boundary)

    word_offsets = byte_offsets[np.flatnonzero(is_word_start)]
    words = split_bytes(data, word_offsets).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(word_offsets, text_offsets),
    )


def _byte_offsets(code_points: np.ndarray) -> np.ndarray:
    widths = np.ones(len(code_points) + 1, np.int32)
    non_ascii = np.flatnonzero(code_points >= 0x80)
    is_escaped_byte = (code_points[non_ascii] >> 8) == 0xDC
    widths[non_ascii + 1] = np.where(
        is_escaped_byte,
        1,
        2 + (code_points[non_ascii] >= 0x800) + (code_points[non_ascii] >= 0x10000),
    )
    widths[0] = 0
    return np.cumsum(widths, out=widths)


def _split_contractions(
    code_points: np.ndarray, is_word_start: np.ndarray, is_text_boundary: np.ndarray
) -> None:
    """Update ``is_word_start`` in place so a word-initial apostrophe and its contraction suffix form their own word."""
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
