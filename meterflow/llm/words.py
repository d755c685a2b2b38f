"""Vectorized tokenization of Arrow text batches that avoids creating a Python object per word."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from meterflow.llm.ragged import offsets_to_parent_indices, slice_by_weight

# Approximate amount of text a task processes at a time, to bound memory use. A single text is never split.
SLICE_BYTES = 2 << 20


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a lookup table mapping each byte to the 1-based index of its first matching pattern, or 0 if none match."""
    matches_by_byte = (
        [bool(re.match(pattern, bytes([byte]))) for pattern in patterns]
        for byte in range(256)
    )
    return bytes(
        matches.index(True) + 1 if any(matches) else 0 for matches in matches_by_byte
    )


# A word is a run of bytes in the same non-zero class. All non-ASCII characters are treated as letters.
NON_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")
ALPHANUMERIC_OR_PUNCTUATION = build_byte_class_table(
    rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]"
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.LargeBinaryArray
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_parent_indices(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry. Hashes are stable across tasks."""
        terms = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))

    def places_in(self, terms: pa.Array) -> np.ndarray:
        """Return the index of each vocabulary entry in ``terms``, or -1 if it is not found."""
        return (
            pc.index_in(self.vocabulary, terms.cast(pa.large_binary()))
            .fill_null(-1)
            .to_numpy()
        )


def split_words(
    texts: pa.Array, class_table: bytes, lower: bool = True
) -> TokenizedTexts:
    """Tokenize texts using a byte class table. ``lower`` lowercases only A-Z. Null texts produce no words."""
    data, text_offsets = get_text_buffer(texts)
    byte_classes = classify_bytes(data, class_table)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    is_word = byte_classes[run_offsets[:-1]] != 0
    words = (
        split_bytes(data.lower() if lower else data, run_offsets)
        .filter(is_word)
        .dictionary_encode()
    )
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(run_offsets[:-1][is_word], text_offsets),
    )


def get_text_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Null texts are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_bytes(data: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split ``data`` into the segments between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def classify_bytes(data: bytes, class_table: bytes) -> np.ndarray:
    """Return the class of each byte."""
    return np.frombuffer(data.translate(class_table), np.uint8)


def iter_text_slices(
    arrays: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of text arrays of at most ``max_bytes`` each. An oversized text gets its own slice."""
    for texts in arrays:
        yield from (texts[row_slice] for row_slice in _iter_slices(texts, max_bytes))


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``max_bytes`` of text in ``column``. An oversized text gets its own slice."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in _iter_slices(batch[column], max_bytes)
        )


def _iter_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    yield from slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
    )
    # Python workers are reused across tasks, so an idle worker would otherwise retain its peak memory allocation.
    pa.default_memory_pool().release_unused()
