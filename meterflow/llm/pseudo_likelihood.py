"""Score documents by masked pseudo-likelihood, using a language model trained on the whole corpus.

Each symbol is masked in turn and predicted from its left and right context by a ``ContextWindowNetwork``. A document's
score is the sum of these conditional log-probabilities (Salazar, Liang, Nguyen and Kirchhoff, "Masked Language Model
Scoring", 2020).

Tokens are runs of letters and digits, with A-Z lowercased, and runs of ASCII punctuation. Frequent tokens each map to
one network symbol. All others are split into word pieces, falling back to single bytes, which are also symbols.
The network therefore sees and predicts every token in full, and needs no out-of-vocabulary symbol.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.ragged import (
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    to_list_array,
)
from meterflow.llm.window_network import ContextWindowNetwork
from meterflow.llm.word_pieces import SINGLE_BYTE_PIECES, count_pieces, encode_words
from meterflow.llm.words import (
    ALPHANUMERIC_OR_PUNCTUATION,
    TokenizedTexts,
    iter_batch_slices,
    split_words,
    iter_text_slices,
)
from meterflow.session import scratch_folder, stored

# Updates are summed in blocks of _BLOCK_SIZE parameters: first within groups of _TEAM_SIZE tasks, then across groups.
_BLOCK_SIZE = 1024
_TEAM_SIZE = 1024
_UPDATES = "team int, block int, tokens double, change array<double>"


class Lexicon(NamedTuple):
    """The frequent ``tokens``, the ``pieces`` that encode all others, and the ``symbols`` (IDs) of both, in order."""

    tokens: pa.Array
    pieces: np.ndarray
    symbols: np.ndarray

    def encode(self, tokenized: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Encode tokenized texts as a flat array of symbol IDs and per-text offsets into it."""
        indices = tokenized.places_in(self.tokens)
        pieces, offsets = encode_words(
            tokenized.vocabulary.filter(indices < 0), self.pieces
        )
        symbol_ids = self.symbols[
            np.concatenate([np.arange(len(self.tokens)), len(self.tokens) + pieces])
        ]
        starts = indices.astype(np.int64)
        lengths = np.ones(len(indices), np.int64)
        starts[indices < 0], lengths[indices < 0] = len(self.tokens) + offsets[
            :-1
        ], np.diff(offsets)
        starts = starts[tokenized.ids]
        lengths = lengths[tokenized.ids]
        return (
            symbol_ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[tokenized.offsets],
        )


class MaskedLanguageModel(NamedTuple):
    lexicon: Lexicon
    network: ContextWindowNetwork

    def score(self, text: Column) -> Column:
        """Return a struct of the full text's ``n_tokens`` and ``log_likelihood`` (nats), both 0 if it has no tokens."""
        lexicon, network = self

        @F.arrow_udf("struct<n_tokens: long, log_likelihood: double>")
        def pseudo_likelihood(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for tokenized in map(_tokens, iter_text_slices(text_batches)):
                symbols, offsets = lexicon.encode(tokenized)
                log_likelihoods = segment_sums(
                    network.log_probabilities(symbols, offsets), offsets
                )
                yield pa.StructArray.from_arrays(
                    [tokenized.counts, log_likelihoods], ["n_tokens", "log_likelihood"]
                )

        return pseudo_likelihood(text)


def fit_language_model(
    docs: DataFrame,
    vocabulary_size: int = 4096,
    parts: int = 4,
    learning_rate: float = 0.2,
) -> MaskedLanguageModel:
    """Train on every token of ``docs (text)``, including duplicate rows. An empty corpus yields a uniform model.

    The corpus is split by hash into ``parts`` shards, processed sequentially. For each shard, every task trains a
    replica of the network on its partition, and the replicas are averaged, weighted by token count. The model
    therefore depends slightly on the partitioning. Only the model is broadcast and collected. It has symbols for up to
    ``vocabulary_size`` whole tokens, up to the same number of word pieces, and every byte.
    """
    texts = docs.select("text")
    lexicon, frequencies = _fit_lexicon(texts, vocabulary_size)
    network = ContextWindowNetwork(frequencies)
    for shard_index in range(parts):
        shard = texts.filter(F.pmod(F.xxhash64("text"), parts) == shard_index)
        network = _train_and_average(
            shard, lexicon, network, learning_rate / (shard_index + 1)
        )
    return MaskedLanguageModel(lexicon, network)


def score_documents(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` for each row of ``docs``.

    A null text, or one without tokens, has a log-likelihood of 0 and a null perplexity. Other columns are ignored.
    """
    return docs.select("doc_id", model.score(F.col("text")).alias("score")).selectExpr(
        "doc_id",
        "score.n_tokens",
        "score.log_likelihood AS pseudo_log_likelihood",
        "exp(-try_divide(score.log_likelihood, score.n_tokens)) AS pseudo_perplexity",
    )


def _tokens(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, ALPHANUMERIC_OR_PUNCTUATION)


def _fit_lexicon(texts: DataFrame, size: int) -> tuple[Lexicon, np.ndarray]:
    """Build the lexicon from exact counts of all tokens, and return it with its symbol frequencies."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, "text", 8 << 20):
            tokenized = _tokens(batch["text"])
            yield pa.record_batch(
                {
                    "token": tokenized.vocabulary.cast(pa.binary()),
                    "count": np.bincount(tokenized.ids),
                }
            )

    def iter_rare_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for batch in iter_batch_slices(batches, "token"):
            rare_rows = batch.filter(pc.invert(pc.is_in(batch["token"], tokens)))
            yield rare_rows["token"], rare_rows["count"].to_numpy()

    def count_candidate_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rare_tokens, occurrences in iter_rare_tokens(batches):
            yield pa.record_batch(
                list(count_pieces(rare_tokens, occurrences)), ["piece", "count"]
            )

    def count_piece_usage(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        usage_counts = np.zeros(len(pieces), np.int64)
        for rare_tokens, occurrences in iter_rare_tokens(batches):
            piece_indices, offsets = encode_words(rare_tokens, pieces)
            np.add.at(
                usage_counts, piece_indices, np.repeat(occurrences, np.diff(offsets))
            )
        yield pa.record_batch(
            {
                "place": np.flatnonzero(usage_counts),
                "count": usage_counts[usage_counts > 0],
            }
        )

    total = F.sum("count").alias("count")
    with scratch_folder(texts.sparkSession, "token-counts") as temp_dir:
        counts = stored(
            texts.mapInArrow(count_tokens, "token binary, count long")
            .groupBy("token")
            .agg(total),
            temp_dir,
        )
        top_tokens = counts.orderBy(F.desc("count"), "token").limit(size).toArrow()
        tokens = top_tokens["token"].combine_chunks()
        candidates = (
            counts.mapInArrow(count_candidate_pieces, "piece long, count long")
            .groupBy("piece")
            .agg(total)
        )
        top_pieces = candidates.orderBy(F.desc("count"), "piece").limit(size).toArrow()
        pieces = np.concatenate([SINGLE_BYTE_PIECES, top_pieces["piece"].to_numpy()])
        usage = (
            counts.mapInArrow(count_piece_usage, "place long, count long")
            .groupBy("place")
            .agg(total)
            .toArrow()
        )

    piece_counts = np.bincount(
        usage["place"].to_numpy(), usage["count"].to_numpy(), len(pieces)
    )
    frequencies = np.concatenate([top_tokens["count"].to_numpy(), piece_counts]) + 0.5
    order = np.argsort(-frequencies, kind="stable")
    return Lexicon(tokens, pieces, np.argsort(order)), frequencies[order]


def _train_and_average(
    texts: DataFrame, lexicon: Lexicon, network: ContextWindowNetwork, rate: float
) -> ContextWindowNetwork:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = ContextWindowNetwork(network.frequencies, network.parameters)
        tokenized_batches = (
            _tokens(batch["text"]) for batch in iter_batch_slices(batches, "text")
        )
        if n_tokens := replica.train(map(lexicon.encode, tokenized_batches), rate):
            weighted_delta = (replica.parameters - network.parameters).astype(
                np.float64
            ) * n_tokens
            blocks = to_list_array(
                weighted_delta,
                [*range(0, len(weighted_delta), _BLOCK_SIZE), len(weighted_delta)],
            )
            group_id = TaskContext.get().partitionId() // _TEAM_SIZE
            yield _build_update_batch(
                [(group_id, block_id) for block_id in range(len(blocks))],
                [n_tokens] * len(blocks),
                blocks,
            )

    group_sums = (
        texts.mapInArrow(train_partition, _UPDATES)
        .repartition("team", "block")
        .mapInArrow(_sum_updates, _UPDATES)
    )
    totals = (
        group_sums.withColumn("team", F.lit(0))
        .repartition("block")
        .mapInArrow(_sum_updates, _UPDATES)
        .toArrow()
    )
    if not len(totals):
        return network
    total_delta, _ = from_list_array(totals.sort_by("block")["change"])
    return ContextWindowNetwork(
        network.frequencies,
        network.parameters + total_delta / totals["tokens"][0].as_py(),
    )


def _sum_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    token_counts = defaultdict(float)
    deltas = defaultdict(float)
    for batch in batches:
        for group_id, block_id, n_tokens, delta in zip(*batch.columns):
            token_counts[group_id.as_py(), block_id.as_py()] += n_tokens.as_py()
            deltas[group_id.as_py(), block_id.as_py()] += delta.values.to_numpy()
    if token_counts:
        yield _build_update_batch(
            list(token_counts), list(token_counts.values()), pa.array(deltas.values())
        )


def _build_update_batch(
    keys: list[tuple[int, int]], tokens: list[float], deltas: pa.Array
) -> pa.RecordBatch:
    group_ids, block_ids = np.array(keys, np.int32).T
    return pa.record_batch(
        {
            "team": group_ids,
            "block": block_ids,
            "tokens": np.array(tokens, float),
            "change": deltas,
        }
    )
