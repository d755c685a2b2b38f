"""Positional inverted index of a corpus, stored as a Parquet table and used to search for phrases from test items.

The index is partitioned by document. Each segment covers a few megabytes of text and has one row per term, holding the
term's positions in that segment. Posting lists therefore stay bounded regardless of corpus size or term frequency, and
segments are searched independently.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.phrase_matching import Postings, match_windows, build_windows
from meterflow.llm.ragged import from_list_array, lengths_to_offsets, to_list_array
from meterflow.llm.words import ALPHANUMERIC, iter_batch_slices, split_words
from meterflow.session import stored

SEGMENT_BYTES = 10 << 20

# Maximum amount of item text to broadcast at once. Larger item sets are searched in multiple blocks.
ITEM_BLOCK_BYTES = 16 << 20

# Each segment has a header row with an empty term, which stores document metadata instead of positions.
_INDEX_SCHEMA = "segment long, term binary, positions array<int>, doc_ids array<long>, doc_words array<int>"
_MATCH_SCHEMA = "segment long, ordinal long, doc_id long, item_id string, start long, end long, is_exact boolean"


class PositionalIndex:
    """An index stored at a path. Documents are identified by ``segment`` and ``ordinal`` within the segment."""

    def __init__(self, spark: SparkSession, path: str):
        self._rows = spark.read.schema(_INDEX_SCHEMA).parquet(path)

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PositionalIndex":
        """Index every word of ``docs (doc_id, text)`` without a shuffle. ``path`` must not already exist.

        Each row is a separate document, even if its id is null or duplicated. A null text has no words.
        """

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_segment = TaskContext.get().partitionId() << 32
            for segment, rows in enumerate(
                iter_batch_slices(batches, "text", segment_bytes), first_segment
            ):
                yield _build_segment_index(segment, rows)

        texts = docs.select(F.col("doc_id").cast("long"), "text")
        options = {
            "compression": "zstd",
            "parquet.enable.dictionary": "false",
            "parquet.block.size": 32 << 20,
        }
        texts.mapInArrow(index_partition, _INDEX_SCHEMA).write.options(
            **options
        ).parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return ``segment``, ``ordinal``, ``doc_id`` and ``n_words`` for every document."""
        exploded = F.posexplode(F.arrays_zip("doc_ids", "doc_words")).alias(
            "ordinal", "document"
        )
        return self._rows.select("segment", exploded).selectExpr(
            "segment",
            "bigint(ordinal)",
            "document.doc_ids AS doc_id",
            "bigint(document.doc_words) AS n_words",
        )

    def search(
        self,
        items: DataFrame,
        window: int,
        slop: int = 0,
        block_bytes: int = ITEM_BLOCK_BYTES,
    ) -> DataFrame:
        """Search for every ``window``-word phrase in ``items (item_id, text)``. A shorter item is a single phrase.

        Returns ``segment``, ``ordinal``, ``doc_id``, ``item_id`` (as a string) and the matched word range from
        ``start`` to ``end`` (exclusive). Matches are either exact (``is_exact``) or contain the phrase's words in order
        with up to ``slop`` intervening words. Ranges may overlap. An item without words matches nothing.
        """
        items = items.select(F.col("item_id").cast("string"), "text").distinct()
        n_blocks = max(
            1,
            math.ceil(
                (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes
            ),
        )
        block_id = F.pmod(F.xxhash64("item_id", "text"), n_blocks)
        matches = (
            self._search_block(items.filter(block_id == i).toArrow(), window, slop)
            for i in range(n_blocks)
        )
        return reduce(DataFrame.unionByName, map(stored, matches))

    def _search_block(self, items: pa.Table, window: int, slop: int) -> DataFrame:
        item_ids = items["item_id"].combine_chunks()
        windows = build_windows(
            split_words(items["text"].combine_chunks(), ALPHANUMERIC), window
        )
        terms = pa.chunked_array([windows.words.vocabulary.cast(pa.binary()), [b""]])
        query_terms = self._rows.sparkSession.createDataFrame(pa.table({"term": terms}))

        def search_segment(rows: pa.Table) -> pa.Table:
            doc_ids, doc_words = (
                rows[name].drop_null()[0].values for name in ("doc_ids", "doc_words")
            )
            doc_starts = lengths_to_offsets(doc_words.to_numpy())
            postings = Postings(*from_list_array(rows["positions"]), doc_starts)
            spans = match_windows(
                postings,
                windows.words.places_in(rows["term"].combine_chunks()),
                windows,
                slop,
            )
            ordinals = postings.document_at(spans.starts)
            columns = {
                "segment": pa.repeat(rows["segment"][0], len(ordinals)),
                "ordinal": ordinals,
                "doc_id": doc_ids.take(ordinals),
                "item_id": item_ids.take(spans.items),
                "start": spans.starts - doc_starts[ordinals],
                "end": spans.ends - doc_starts[ordinals],
                "is_exact": spans.is_exact,
            }
            return pa.table(columns)

        posting_lists = self._rows.join(F.broadcast(query_terms), "term", "left_semi")
        return posting_lists.groupBy("segment").applyInArrow(
            search_segment, _MATCH_SCHEMA
        )


def _build_segment_index(segment: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(rows["text"], ALPHANUMERIC)
    by_term = np.sort(words.ids.astype(np.int64) << 32 | np.arange(len(words.ids)))
    terms = pa.concat_arrays([pa.array([b""]), words.vocabulary.cast(pa.binary())])

    def build_header_column(values: pa.Array | np.ndarray) -> pa.Array:
        header = to_list_array(values, [0, len(values)])
        return pa.concat_arrays([header, pa.nulls(len(words.vocabulary), header.type)])

    columns = {
        "segment": np.full(len(terms), segment),
        "term": terms,
        "positions": to_list_array(
            by_term.astype(np.int32),
            lengths_to_offsets(np.bincount(words.ids + 1, minlength=1)),
        ),
        "doc_ids": build_header_column(rows["doc_id"]),
        "doc_words": build_header_column(words.counts.astype(np.int32)),
    }
    return pa.record_batch(columns)
