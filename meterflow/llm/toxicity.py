"""A toxicity classifier trained by positive-unlabelled (PU) learning, with no negative examples.

The unlabelled data is a mixture in which a known fraction, the class prior, is toxic. The loss on negatives is
therefore the loss on unlabelled data minus the prior times the loss on positives. A flexible model can overfit and
drive that estimate below zero, so training applies a correction whenever it turns negative (Kiryo, Niu, du Plessis and
Sugiyama, "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.boosting import sigmoid
from meterflow.llm.ragged import (
    from_list_array,
    offsets_to_parent_indices,
    to_list_array,
)
from meterflow.llm.spreading import sample_documents
from meterflow.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    iter_batch_slices,
    split_words,
    iter_text_slices,
)
from meterflow.session import scratch_folder, stored

# Terms are whole words plus their prefixes of these byte lengths, which act as stems for inflected forms.
_STEM_BYTE_LENGTHS = (4, 5, 6, 7)

# A term's rate is its occurrences per 100 words, capped where further occurrences add no information.
_RATE_WORDS = 100
_RATE_LEVEL = 2.0

# To be selected, a term needs this document frequency among the positives and this log-likelihood ratio over chance.
_MIN_DOC_FREQUENCY = 2
_MIN_EVIDENCE = 2.0

# Scale down the feature shared by all terms so that the ridge penalty still favours per-term weights.
_SHARED_SCALE = 0.5


class CooMatrix(NamedTuple):
    """A sparse matrix with ``n_rows`` rows in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def log_odds(self, parameters: np.ndarray) -> np.ndarray:
        """Apply a linear model to each row. The last parameter is the intercept."""
        return (
            np.bincount(self.rows, self.values * parameters[self.columns], self.n_rows)
            + parameters[-1]
        )

    def mean_gradient(self, logit_grads: np.ndarray, n_parameters: int) -> np.ndarray:
        """Return the gradient of the mean loss, given the loss derivative with respect to each row's log-odds."""
        weight_grads = np.bincount(
            self.columns, self.values * logit_grads[self.rows], n_parameters - 1
        )
        return np.append(weight_grads, logit_grads.sum()) / self.n_rows


class ToxicityModel(NamedTuple):
    """A linear model whose parameters are one weight per term, a weight shared by all terms, and the intercept."""

    terms: pa.Array
    parameters: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null or empty text gets the minimum, intercept-only score."""
        terms, parameters = self

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(sigmoid(_build_features(texts, terms).log_odds(parameters)))
                for texts in iter_text_slices(batches)
            )

        return toxicity(text)


def fit_toxicity(
    docs_df: DataFrame,
    confirmed_df: DataFrame,
    prior: float,
    *,
    max_positives: int = 5_000,
    max_unlabelled: int = 30_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit a model on ``docs_df (doc_id, text)``, using the documents in ``confirmed_df (doc_id)`` as positives.

    All of ``docs_df`` is treated as unlabelled data. Null and unmatched ids are ignored, and positives are deduplicated
    by text. If there are no positives, the model predicts the prior for every text.

    :param prior: the fraction of toxic texts in ``docs_df``.
    :param max_positives: the maximum number of confirmed documents to train on.
    :param max_unlabelled: the maximum number of unlabelled documents used to fit the weights. Term selection uses all
        of ``docs_df``.
    :param max_terms: the maximum number of terms in the model. Only their rates in the two samples are collected.
    """
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    positive_df = (
        sample_documents(
            docs_df, confirmed_df.select("doc_id").distinct(), max_positives
        )
        .select("text")
        .distinct()
    )
    unlabelled_df = sample_documents(
        docs_df, docs_df.select("doc_id").distinct(), max_unlabelled
    ).select("text")
    with scratch_folder(docs_df.sparkSession, "toxicity") as folder:
        positive_df, unlabelled_df = stored(positive_df, folder), stored(
            unlabelled_df, folder
        )
        if positive_df.isEmpty():
            return ToxicityModel(
                pa.array([], pa.large_binary()),
                np.array([0.0, np.log(prior / (1 - prior))]),
            )
        terms = _select_discriminative_terms(
            positive_df, docs_df.select("text"), prior, max_terms, folder
        )
        positives = _collect_features(positive_df, terms)
        unlabelled = _collect_features(unlabelled_df, terms)
    # Initialise texts with any term to about even odds. At a low prior the loss is too flat to learn rare toxic terms.
    start = np.append(
        np.zeros(len(terms)), max(np.log((1 - prior) / prior), 0) / _SHARED_SCALE
    )
    return ToxicityModel(
        terms,
        minimise_pu_risk(positives, unlabelled, prior, len(terms) + 1, start=start),
    )


def minimise_pu_risk(
    positives: CooMatrix,
    unlabelled: CooMatrix,
    prior: float,
    n_features: int,
    steps: int = 400,
    start: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Return the weights and intercept that minimise the non-negative PU risk, using Adam with a ridge penalty.

    The sigmoid loss is bounded, which makes the fit robust to small errors in the prior. Weights are initialised to
    ``start`` and clipped at zero, so the model cannot learn to treat harmless padding as evidence of non-toxic text.
    """
    ridge = np.append(np.full(n_features, 0.01 * prior / np.sqrt(positives.n_rows)), 0)
    parameters = np.append(np.full(n_features, start), np.log(prior / (1 - prior)))
    n_parameters = len(parameters)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        positive_probs, unlabelled_probs = (
            sigmoid(features.log_odds(parameters))
            for features in (positives, unlabelled)
        )
        positive_grad = prior * positives.mean_gradient(
            positive_probs * (1 - positive_probs), n_parameters
        )
        negative_risk = unlabelled_probs.mean() - prior * positive_probs.mean()
        negative_grad = (
            unlabelled.mean_gradient(
                unlabelled_probs * (1 - unlabelled_probs), n_parameters
            )
            - positive_grad
        )
        gradient = ridge * parameters + (
            -negative_grad if negative_risk < 0 else negative_grad - positive_grad
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        learning_rate = 0.2 * (1 - step / (steps + 1))
        parameters -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 0.002 * prior)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters


def _iter_term_forms(words: TokenizedTexts) -> Iterator[pa.Array]:
    """Yield the vocabulary, then its stems for each stem length. A stem is null where the word is too short."""
    yield words.vocabulary
    lengths, (stem_marker, separator) = pc.binary_length(words.vocabulary), pa.array(
        [b"*", b""], pa.large_binary()
    )
    for stem_length in _STEM_BYTE_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.binary_slice(words.vocabulary, 0, stem_length), stem_marker, separator
        )
        yield pc.if_else(pc.greater_equal(lengths, stem_length), stems, None)


def _compute_term_stats(texts_df: DataFrame) -> DataFrame:
    """Return each ``term`` with its document frequency (``texts``) and its mean ``rate`` across all texts."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, "text"):
            words = split_words(batch["text"], ALPHANUMERIC)
            for forms in _iter_term_forms(words):
                terms = forms.dictionary_encode()
                rates = _compute_term_rates(words, [terms.indices])
                totals = {
                    "texts": np.bincount(rates.columns),
                    "rate": np.bincount(rates.columns, rates.values),
                }
                if len(terms.dictionary):
                    yield pa.record_batch(
                        {"term": terms.dictionary.cast(pa.binary()), **totals}
                    )

    grouped = texts_df.mapInArrow(
        count_terms, "term binary, texts long, rate double"
    ).groupBy("term")
    return grouped.agg(
        F.sum("texts").alias("texts"), (F.sum("rate") / texts_df.count()).alias("rate")
    )


def _compute_baseline_rates(texts_df: DataFrame, terms: pa.Array) -> DataFrame:
    """Return the mean rate (``usual``) across all texts of each ``term`` found. Each task emits one row per term."""

    def sum_rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms))
        lookup_terms = terms.cast(pa.large_binary())
        for batch in iter_batch_slices(batches, "text"):
            words = split_words(batch["text"], ALPHANUMERIC)
            forms, vocab_size = list(_iter_term_forms(words)), len(words.vocabulary)
            # Look up all term forms in one call, because every call rebuilds the hash table of lookup terms.
            term_indices = pc.index_in(pa.concat_arrays(forms), lookup_terms)
            rates = _compute_term_rates(
                words,
                [
                    term_indices.slice(i * vocab_size, vocab_size)
                    for i in range(len(forms))
                ],
            )
            totals += np.bincount(rates.columns, rates.values, len(terms))
        yield pa.record_batch(
            {"term": terms.filter(totals > 0), "rate": totals[totals > 0]}
        )

    grouped = texts_df.mapInArrow(sum_rates, "term binary, rate double").groupBy("term")
    return grouped.agg((F.sum("rate") / texts_df.count()).alias("usual"))


def _select_discriminative_terms(
    positive_df: DataFrame, corpus_df: DataFrame, prior: float, limit: int, folder: str
) -> pa.Array:
    """Select up to ``limit`` terms that occur mostly in toxic texts, preferring the highest log-likelihood ratios."""
    candidates_df = stored(
        _compute_term_stats(positive_df).filter(F.col("texts") >= _MIN_DOC_FREQUENCY),
        folder,
    )
    baseline_df = _compute_baseline_rates(
        corpus_df, candidates_df.select("term").toArrow()["term"].combine_chunks()
    )
    lift = F.least(F.col("rate") / F.col("usual"), F.lit(1 / prior))
    log_likelihood_ratio = F.round(
        positive_df.count() * F.col("rate") * (F.log(lift) - 1 + 1 / lift), 6
    )
    rates_df = candidates_df.join(baseline_df, "term")
    ranked_df = rates_df.filter(
        (prior * lift >= 0.5) & (log_likelihood_ratio >= _MIN_EVIDENCE)
    ).orderBy(F.desc(log_likelihood_ratio), "term")
    return (
        ranked_df.limit(limit)
        .select("term")
        .toArrow()["term"]
        .combine_chunks()
        .sort()
        .cast(pa.large_binary())
    )


def _build_features(texts: pa.Array, terms: pa.Array) -> CooMatrix:
    """Build features from the square roots of term rates, so that a few distinct toxic terms register in a long text.

    The last column covers words that match any term, which lets terms with few examples share weight with the rest.
    """
    words = split_words(texts, ALPHANUMERIC)
    lookups = [pc.index_in(forms, terms) for forms in _iter_term_forms(words)]
    shared_lookup = pc.if_else(
        pc.coalesce(*lookups).is_valid(), pa.scalar(len(terms), pa.int32()), None
    )
    rates = _compute_term_rates(words, [*lookups, shared_lookup])
    return rates._replace(
        values=np.sqrt(rates.values)
        * np.where(rates.columns == len(terms), _SHARED_SCALE, 1)
    )


def _compute_term_rates(words: TokenizedTexts, lookups: list[pa.Array]) -> CooMatrix:
    """Return the term rates of each text. Each lookup maps every vocabulary entry to a column index or null."""
    row_keys, cell_keys = words.owners << 32, []
    for lookup in lookups:
        columns = lookup.fill_null(-1).to_numpy()[words.ids]
        cell_keys.append((row_keys | columns)[columns >= 0])
    cell_keys, counts = np.unique(np.concatenate(cell_keys), return_counts=True)
    rates = (
        counts * _RATE_WORDS / np.maximum(words.counts[cell_keys >> 32], _RATE_WORDS)
    )
    return CooMatrix(
        len(words.counts),
        cell_keys >> 32,
        cell_keys.astype(np.int32),
        np.minimum(rates, _RATE_LEVEL),
    )


def _collect_features(texts_df: DataFrame, terms: pa.Array) -> CooMatrix:
    """Collect the feature matrix, with rows sorted by text hash so that the same sample always gives the same model."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, "text"):
            features = _build_features(batch["text"], terms)
            offsets = np.searchsorted(features.rows, np.arange(len(batch) + 1))
            list_arrays = {
                "columns": to_list_array(features.columns, offsets),
                "values": to_list_array(features.values, offsets),
            }
            yield pa.record_batch({"place": batch["place"], **list_arrays})

    schema = "place long, columns array<int>, values array<double>"
    table = (
        texts_df.withColumn("place", F.xxhash64("text"))
        .mapInArrow(extract_features, schema)
        .toArrow()
        .sort_by("place")
    )
    (columns, offsets), (values, _) = from_list_array(
        table["columns"]
    ), from_list_array(table["values"])
    return CooMatrix(len(table), offsets_to_parent_indices(offsets), columns, values)
