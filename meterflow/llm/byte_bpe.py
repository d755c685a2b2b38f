"""Byte-level BPE encoding and decoding, implemented as DuckDB queries within each Spark partition.

Each text is split into words. Words missing from the task's cache are expanded to one token-position row per byte. A
recursive query joins these rows to the merge table and merges each word's leftmost lowest-rank pair until no pair is
left. Decoding joins ids to the vocabulary and concatenates the bytes in order. Neither requires a shuffle.
"""

import base64
import heapq
import os
from collections.abc import Iterator
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.bpe_words import build_character_classes, split_for_bpe
from meterflow.llm.ragged import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_by_weight,
    concat_ranges,
    to_list_array,
)
from meterflow.llm.words import get_text_buffer, iter_text_slices
from meterflow.sources.files import FileSystem

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# The recursive query rewrites the whole word on every merge. Longer words use an equivalent O(n log n) heap algorithm.
LONGEST_RECURSIVE_WORD = 256

# Per-task memory limits: text bytes per batch, token ids per query, and words in the cache.
_TEXT_BYTES = 1 << 20
_IDS_PER_QUERY = 250_000
_REMEMBERED_WORDS = 1_000_000

# Each row holds a token covering bytes [start, stop) of its word, plus the id of the next token. A merged token's id
# is its rank. The right row of the selected pair becomes the merged token, and the left row is dropped.
MERGE_UNTIL_FIXPOINT = """
WITH RECURSIVE tokens(word, start, stop, token, following, settled) AS (
    SELECT word, start, start + 1, token, following, false FROM word_bytes
    UNION ALL
    SELECT t.word,
           CASE WHEN t.start = best.middle THEN best.start ELSE t.start END,
           t.stop,
           CASE WHEN t.start = best.middle THEN best.merged ELSE t.token END,
           CASE WHEN t.stop = best.start THEN best.merged ELSE t.following END,
           best.word IS NULL
    FROM tokens t
    LEFT JOIN (
        SELECT word, (pair >> 32)::INTEGER AS merged, (pair >> 16 & 65535)::INTEGER AS start,
               (pair & 65535)::INTEGER AS middle
        FROM (
            SELECT word, min((merged::BIGINT << 32) + (start << 16) + stop) AS pair
            FROM tokens JOIN merges USING (token, following)
            WHERE NOT settled
            GROUP BY word
        )
    ) best ON best.word = t.word
    WHERE NOT t.settled AND t.start IS DISTINCT FROM best.start
)
SELECT word, token FROM tokens WHERE settled ORDER BY word, start
"""

CONCATENATE_IN_ORDER = """
SELECT text, unhex(string_agg(hex, '' ORDER BY place)) AS bytes, count(*) AS known_ids
FROM text_ids JOIN spellings USING (token)
GROUP BY text
"""


class Vocabulary(NamedTuple):
    """Tokenizer lookup tables: ``tokens (token, bytes)`` and ``merges (token, following, merged)``."""

    tokens: pa.Table
    merges: pa.Table

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Build the tables. Two tokens merge if their concatenation is a token. All 256 single bytes must be tokens."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        splits = (
            (piece[:i], piece[i:], rank)
            for piece, rank in ranks.items()
            for i in range(1, len(piece))
        )
        merges = [
            (ranks[left], ranks[right], rank)
            for left, right, rank in splits
            if left in ranks and right in ranks
        ]
        tokens = {
            "token": pa.array(ranks.values(), pa.int32()),
            "bytes": pa.array(list(ranks), pa.large_binary()),
        }
        return cls(
            pa.table(tokens),
            pa.table(
                list(np.array(merges, np.int32).reshape(-1, 3).T.copy()),
                ["token", "following", "merged"],
            ),
        )


def read_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Read a rank file with one base64 token and its rank per line. The default file is in ``$TOKENIZER_DIR``."""
    path = (
        path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_RANK_FILE}"
    )
    lines = (
        line.split()
        for line in FileSystem(spark, path).read_text(path).splitlines()
        if line
    )
    return Vocabulary.from_ranks(
        {base64.b64decode(piece): int(rank) for piece, rank in lines}
    )


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode the full text as token ids, without special tokens. Null or empty text yields an empty array."""

    @F.arrow_udf("array<int>")
    def bpe_encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _open_database(vocabulary) as database:
            yield from map(
                _Encoder(database, vocabulary).encode,
                iter_text_slices(columns, _TEXT_BYTES),
            )

    return bpe_encode(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Returns empty bytes for a null or empty list, and null if any id is null or unknown."""

    @F.arrow_udf("binary")
    def bpe_decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _open_database(vocabulary) as database:
            yield from (
                _decode_token_ids(database, id_lists)
                for id_lists in _iter_list_slices(columns)
            )

    return bpe_decode(ids)


def encode_and_decode(text: Column, vocabulary: Vocabulary) -> Column:
    """Round-trip text in a single UDF, returning a struct of the encoded ``ids`` and their ``decoded`` bytes."""

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def bpe_round_trip(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _open_database(vocabulary) as database:
            for ids in _iter_list_slices(
                map(
                    _Encoder(database, vocabulary).encode,
                    iter_text_slices(columns, _TEXT_BYTES),
                )
            ):
                yield pa.StructArray.from_arrays(
                    [ids, _decode_token_ids(database, ids)], ["ids", "decoded"]
                )

    return bpe_round_trip(text)


def _iter_list_slices(columns: Iterator[pa.ListArray]) -> Iterator[pa.ListArray]:
    for id_lists in columns:
        yield from (
            id_lists[row_slice]
            for row_slice in slice_by_weight(
                id_lists.value_lengths().fill_null(0).to_numpy(), _IDS_PER_QUERY
            )
        )


def _open_database(vocabulary: Vocabulary) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with the vocabulary tables, single-threaded so it uses only the task's core."""
    database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    database.from_arrow(vocabulary.merges).create("merges")
    database.from_arrow(vocabulary.tokens).select("token, hex(bytes) AS hex").create(
        "spellings"
    )
    return database


def _decode_token_ids(
    database: duckdb.DuckDBPyConnection, id_lists: pa.ListArray
) -> pa.Array:
    lengths = id_lists.value_lengths().fill_null(0)
    ids = id_lists.flatten()
    text_indices = offsets_to_parent_indices(
        lengths_to_offsets(lengths.to_numpy())
    ).astype(np.int32)
    database.register(
        "text_ids",
        pa.table(
            {
                "text": text_indices,
                "place": np.arange(len(ids), dtype=np.int32),
                "token": ids,
            }
        ),
    )
    decoded = database.sql(CONCATENATE_IN_ORDER).to_arrow_table()
    decoded = decoded.take(
        pc.index_in(
            pa.array(range(len(id_lists)), pa.int32()), decoded["text"].combine_chunks()
        )
    )
    all_ids_known = pc.equal(decoded["known_ids"].fill_null(0), lengths)
    return (
        pc.if_else(all_ids_known, decoded["bytes"].fill_null(b""), None)
        .combine_chunks()
        .cast(pa.binary())
    )


class _Encoder:
    """A per-task BPE encoder that caches the token ids of each word."""

    def __init__(self, database: duckdb.DuckDBPyConnection, vocabulary: Vocabulary):
        self._database = database
        self._pieces = vocabulary.tokens["bytes"].combine_chunks()
        self._tokens = vocabulary.tokens["token"].to_numpy()
        self._ranks = dict(
            zip(self._pieces.to_numpy(zero_copy_only=False), self._tokens.tolist())
        )
        self._byte_tokens = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._classes = build_character_classes()
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        words = split_for_bpe(texts, self._classes)
        cache_indices = words.places_in(self._words).copy()
        is_long = pc.binary_length(words.vocabulary).to_numpy() > LONGEST_RECURSIVE_WORD
        for mask, merge_fn in (
            (~is_long, self._merge_recursively),
            (is_long, self._merge_from_heaps),
        ):
            cache_misses = np.flatnonzero(mask & (cache_indices < 0))
            if len(cache_misses):
                cache_indices[cache_misses] = len(self._words) + np.arange(
                    len(cache_misses)
                )
                new_words = words.vocabulary.take(cache_misses)
                self._words = pa.concat_arrays([self._words, new_words])
                self._ids = pa.concat_arrays([self._ids, merge_fn(new_words)])
        ids, offsets = from_list_array(self._ids.take(cache_indices).take(words.ids))
        return to_list_array(ids, offsets[words.offsets])

    def _forget(self) -> None:
        """Reset the cache to the vocabulary, with each token's bytes mapped to its own id."""
        self._words, self._ids = self._pieces, to_list_array(
            self._tokens, np.arange(len(self._tokens) + 1)
        )

    def _merge_recursively(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_text_buffer(words)
        tokens = self._byte_tokens[np.frombuffer(data, np.uint8)]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        word_bytes = {
            "word": offsets_to_parent_indices(offsets).astype(np.int32),
            "start": concat_ranges(
                np.zeros(len(words), np.int64), np.diff(offsets)
            ).astype(np.int32),
            "token": tokens,
            "following": next_tokens,
        }
        self._database.register("word_bytes", pa.table(word_bytes))
        merged = self._database.sql(MERGE_UNTIL_FIXPOINT).to_arrow_table()
        return to_list_array(
            merged["token"].to_numpy(),
            lengths_to_offsets(np.bincount(merged["word"].to_numpy())),
        )

    def _merge_from_heaps(self, words: pa.Array) -> pa.ListArray:
        return pa.array(
            [_merge_with_heap(word, self._ranks) for word in words.to_pylist()],
            pa.list_(pa.int32()),
        )


def _merge_with_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the leftmost lowest-rank pair until none is left. ``stops`` is 0 at positions where no token starts."""
    stops = list(range(1, len(word) + 1))
    prev_starts = list(range(-1, len(word)))
    heap = []

    def push_pair(middle: int) -> None:
        if 0 < middle < len(word):
            start, stop = prev_starts[middle], stops[middle]
            if (rank := ranks.get(word[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, middle, stop))

    for position in range(len(word)):
        push_pair(position)
    while heap:
        _, start, middle, stop = heapq.heappop(heap)
        if stops[start] == middle and stops[middle] == stop:
            stops[start], stops[middle], prev_starts[stop] = stop, 0, start
            push_pair(start)
            push_pair(stop)
    return [ranks[word[start:stop]] for start, stop in enumerate(stops) if stop]
