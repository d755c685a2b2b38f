"""Build word shingle sets for documents and keep the shingles that occur in more than one document.

Each shingle is identified by a 64-bit hash, called a token. The probability of a hash collision between two
20,000-word documents is 2 in 10^11.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.ragged import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    places_in,
    concat_ranges,
    run_offsets,
    segment_sums,
    to_list_array,
)
from meterflow.llm.words import NON_SPACE, iter_batch_slices, split_words

# Target number of token occurrences per bucket. Each bucket is a hash range that is counted by one task.
_TOKENS_PER_BUCKET = 2_000_000

# The most frequent (hot) tokens are counted up front and broadcast to avoid skew from shuffling all their occurrences
# to one task. The choice of hot tokens only affects performance, never the results.
_HOT_TOKENS = 500_000
_HOT_COUNT = 200
_FIRST_HOT_NUMBER = 1 << 62

# Schema of the packed shuffle rows: one row per document slice and target bucket. The first three arrays have one
# entry per run of tokens from the same document.
_PARCELS = "bucket int, doc_ids array<long>, sizes array<int>, lengths array<int>, tokens array<long>"

_MIXER = np.uint64(0x9E3779B97F4A7C15)


class _TokenStats(NamedTuple):
    occurrences: int
    hot_tokens: np.ndarray
    hot_counts: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated tokens of each text, and the per-text offsets.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``width`` words produces a single
    shingle, and a text with no words produces none.
    """
    words = split_words(texts, NON_SPACE)
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    hashes = np.insert(
        words.hashes()[words.ids], np.repeat(words.offsets[1:], padding), 0
    )
    tokens = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        tokens += hashes[shift : shift + len(tokens)]
        tokens *= _MIXER
        tokens ^= tokens >> np.uint64(29)
    counts = np.maximum(words.counts + padding - width + 1, 0)
    tokens = tokens[
        concat_ranges(lengths_to_offsets(words.counts + padding)[:-1], counts)
    ].view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        tokens[start:stop].sort()
    unique_indices = run_offsets(offsets_to_parent_indices(offsets), tokens)[:-1]
    return tokens[unique_indices], np.searchsorted(unique_indices, offsets)


def find_shared_shingles(docs_df: DataFrame, width: int) -> DataFrame:
    """Return each document's shingle set ``size`` and its ``shared`` tokens, in ascending order of frequency.

    ``docs_df (doc_id, text)`` must have unique ids. ``shared`` holds ``(frequency, token)`` structs for the tokens that
    also occur in another document, remapped to smaller ids. The remaining tokens cannot be in any intersection, so a
    join only needs them counted in ``size``. A token has the same frequency in every row: its document frequency, or a
    lower bound on it for a hot token.
    """
    token_stats = _collect_token_stats(docs_df, width)
    spark = docs_df.sparkSession
    num_buckets = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(token_stats.occurrences / _TOKENS_PER_BUCKET),
    )

    def partition_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, "text"):
            yield _partition_tokens(
                batch["doc_id"].to_numpy(),
                *build_shingle_sets(batch["text"], width),
                token_stats,
                num_buckets,
            )

    def filter_shared_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if bucket_data := _unpack_bucket(batches):
            yield _filter_shared_tokens(bucket_data, token_stats, num_buckets)

    def group_by_document(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if bucket_data := _unpack_bucket(batches):
            yield _sort_shingle_sets(bucket_data)

    return (
        docs_df.mapInArrow(partition_tokens, _PARCELS)
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(filter_shared_tokens, f"{_PARCELS}, frequencies array<int>")
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(
            group_by_document,
            "doc_id long, size long, shared array<struct<frequency: int, token: long>>",
        )
    )


def _collect_token_stats(docs_df: DataFrame, width: int) -> _TokenStats:
    """Collect the total number of token occurrences and the counts of the hot tokens.

    The total is aggregated under a null token. Other tokens are only counted in document slices where they repeat.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, "text"):
            tokens, _ = build_shingle_sets(batch["text"], width)
            yield pa.record_batch(
                list(_count_repeated_tokens(tokens)), ["token", "count"]
            )
            yield pa.record_batch(
                {"token": pa.nulls(1, pa.int64()), "count": [len(tokens)]}
            )

    counts_df = (
        docs_df.mapInArrow(count_tokens, "token long, count long")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )
    top_counts = (
        counts_df.filter(f"count >= {_HOT_COUNT}")
        .orderBy(F.desc("count"), "token")
        .limit(_HOT_TOKENS + 1)
        .toArrow()
    )
    total = top_counts["count"][0].as_py() if len(top_counts) else 0
    hot_table = top_counts.drop_null()
    return _TokenStats(
        total,
        hot_table["token"].to_numpy(),
        np.minimum(hot_table["count"].to_numpy(), np.iinfo(np.int32).max),
    )


def _count_repeated_tokens(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens that occur more than once, and their counts."""
    sorted_tokens = np.sort(tokens)
    duplicates = sorted_tokens[1:][sorted_tokens[1:] == sorted_tokens[:-1]]
    run_bounds = run_offsets(duplicates)
    return duplicates[run_bounds[:-1]], np.diff(run_bounds) + 1


def _partition_tokens(
    doc_ids: np.ndarray,
    tokens: np.ndarray,
    offsets: np.ndarray,
    token_stats: _TokenStats,
    num_buckets: int,
) -> pa.RecordBatch:
    """Partition tokens by hash range. Hot tokens go to their document's bucket instead, in a run that may be empty."""
    is_hot = places_in(token_stats.hot_tokens, tokens) >= 0
    doc_indices = offsets_to_parent_indices(offsets)[~is_hot]
    bucket_ids = _hash_bucket(tokens[~is_hot], num_buckets)
    run_bounds = run_offsets(doc_indices, bucket_ids)
    doc_indices = np.concatenate(
        [np.arange(len(doc_ids)), doc_indices[run_bounds[:-1]]]
    )
    return _pack_by_bucket(
        np.concatenate(
            [_document_bucket(doc_ids, num_buckets), bucket_ids[run_bounds[:-1]]]
        ),
        doc_ids[doc_indices],
        np.diff(offsets)[doc_indices],
        np.concatenate([segment_sums(is_hot, offsets), np.diff(run_bounds)]),
        tokens=np.concatenate([tokens[is_hot], tokens[~is_hot]]),
    )


def _filter_shared_tokens(
    bucket_data: dict[str, np.ndarray], token_stats: _TokenStats, num_buckets: int
) -> pa.RecordBatch:
    """Count the tokens in one bucket, keep the shared ones and assign them to their documents' buckets."""
    repeated_tokens, counts = _count_repeated_tokens(bucket_data["tokens"])
    # The lookup returns the first match, so a hot token gets the same id and count in every task.
    indices = places_in(
        np.concatenate([token_stats.hot_tokens, repeated_tokens]), bucket_data["tokens"]
    )
    repeated_ids = np.arange(len(repeated_tokens)) * num_buckets + _hash_bucket(
        repeated_tokens, num_buckets
    )
    token_ids = np.concatenate(
        [
            _FIRST_HOT_NUMBER + np.argsort(np.argsort(token_stats.hot_tokens)),
            repeated_ids,
        ]
    )
    frequencies = np.concatenate([token_stats.hot_counts, counts]).astype(np.int32)
    lengths = segment_sums(indices >= 0, lengths_to_offsets(bucket_data["lengths"]))
    indices = indices[indices >= 0]
    keep_mask = (lengths > 0) | (bucket_data["lengths"] == 0)
    runs = (
        bucket_data["doc_ids"][keep_mask],
        bucket_data["sizes"][keep_mask],
        lengths[keep_mask],
    )
    return _pack_by_bucket(
        _document_bucket(runs[0], num_buckets),
        *runs,
        tokens=token_ids[indices],
        frequencies=frequencies[indices],
    )


def _sort_shingle_sets(bucket_data: dict[str, np.ndarray]) -> pa.RecordBatch:
    doc_ids, first_runs, run_doc_indices = np.unique(
        bucket_data["doc_ids"], return_index=True, return_inverse=True
    )
    doc_indices = np.repeat(run_doc_indices, bucket_data["lengths"])
    order = np.lexsort(
        [bucket_data["tokens"], doc_indices << 32 | bucket_data["frequencies"]]
    )
    shared = pa.record_batch(
        {"frequency": bucket_data["frequencies"], "token": bucket_data["tokens"]}
    ).take(order)
    shared_lists = to_list_array(
        shared.to_struct_array(),
        lengths_to_offsets(np.bincount(doc_indices, minlength=len(doc_ids))),
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "size": bucket_data["sizes"][first_runs].astype(np.int64),
            "shared": shared_lists,
        }
    )


def _hash_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return (
        (hashes.view(np.uint64) >> np.uint64(32)) * np.uint64(num_buckets)
        >> np.uint64(32)
    ).astype(np.int32)


def _document_bucket(doc_ids: np.ndarray, num_buckets: int) -> np.ndarray:
    return _hash_bucket(doc_ids.view(np.uint64) * _MIXER, num_buckets)


def _pack_by_bucket(
    bucket_ids: np.ndarray,
    doc_ids: np.ndarray,
    sizes: np.ndarray,
    lengths: np.ndarray,
    **values: np.ndarray,
) -> pa.RecordBatch:
    """Pack runs into one row per target bucket. Run ``i`` has ``lengths[i]`` entries in each array of ``values``."""
    order = np.argsort(bucket_ids, kind="stable")
    bucket_offsets = run_offsets(bucket_ids[order])
    value_indices = concat_ranges(lengths_to_offsets(lengths)[order], lengths[order])
    run_columns = {
        "doc_ids": doc_ids,
        "sizes": sizes.astype(np.int32),
        "lengths": lengths.astype(np.int32),
    }
    columns = {
        name: to_list_array(column[order], bucket_offsets)
        for name, column in run_columns.items()
    }
    columns |= {
        name: to_list_array(
            column[value_indices], lengths_to_offsets(lengths[order])[bucket_offsets]
        )
        for name, column in values.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order][bucket_offsets[:-1]], **columns}
    )


def _unpack_bucket(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """Flatten a bucket's packed rows into one array per column. Return an empty dict if there are no batches."""
    if not (batch_list := list(batches)):
        return {}
    table = pa.Table.from_batches(batch_list).drop_columns("bucket")
    return {name: from_list_array(table[name])[0] for name in table.column_names}
