"""Tests that the context window network is normalised and trainable, and that its scores separate language from noise."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from meterflow.llm import pseudo_likelihood
from meterflow.llm.pseudo_likelihood import fit_language_model, score_documents
from meterflow.llm.window_network import ContextWindowNetwork
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

NUM_SYMBOLS = 80


@pytest.fixture
def network():
    frequencies = 1000 / np.arange(1, NUM_SYMBOLS + 1)
    num_parameters = len(ContextWindowNetwork(frequencies).parameters)
    return ContextWindowNetwork(
        frequencies, np.random.default_rng(0).normal(0, 0.4, num_parameters)
    )


def generate_sentences(seed: int, num_words: int = 200) -> list[str]:
    """Generate words from a synthetic Markov chain in which each word has two possible successors."""
    rng, word_ids = random.Random(seed), [seed % 30]
    for _ in range(num_words - 1):
        word_ids.append((7 * word_ids[-1] + rng.randrange(2)) % 30)
    return [f"w{word_id}" for word_id in word_ids]


def reference_log_probabilities(
    network: ContextWindowNetwork, symbols: np.ndarray, offsets: np.ndarray
) -> list[float]:
    """Compute the network's forward pass one symbol at a time, in double precision."""
    embeddings, hidden_weights, class_weights, symbol_weights = network._layers(
        network.parameters.astype(float)
    )
    result = []
    padding = [len(network.frequencies)] * 2
    for sequence in np.split(symbols, offsets):
        padded = np.array([*padding, *sequence, *padding])
        for pos, symbol in enumerate(sequence):
            hidden = np.append(
                np.tanh(
                    embeddings[padded[pos + np.array([0, 1, 3, 4])]].ravel()
                    @ hidden_weights
                )[:-1],
                1,
            )
            class_logits = class_weights @ hidden
            symbol_logits = symbol_weights @ hidden
            class_id = network._classes[symbol]
            log_normaliser = np.logaddexp.reduce(class_logits) + np.logaddexp.reduce(
                symbol_logits[network._classes == class_id]
            )
            result.append(
                class_logits[class_id] + symbol_logits[symbol] - log_normaliser
            )
    return result


def measure_peak_memory(func, *args) -> int:
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_masked_symbol_probabilities_sum_to_one_and_use_bidirectional_context(network):
    def predict_masked(left: int, right: int) -> np.ndarray:
        sequences = np.array(
            [[3, left, symbol, right, 9] for symbol in range(NUM_SYMBOLS)]
        )
        return np.exp(
            network.log_probabilities(
                sequences.ravel(), np.arange(NUM_SYMBOLS + 1) * 5
            )[2::5]
        )

    assert predict_masked(1, 2).sum() == pytest.approx(1, abs=1e-5)
    assert not np.allclose(
        predict_masked(1, 2), predict_masked(5, 2)
    ) and not np.allclose(predict_masked(1, 2), predict_masked(1, 5))


def test_context_does_not_cross_document_boundaries(network):
    batch_log_probs = network.log_probabilities(np.arange(9), np.array([0, 4, 4, 9]))
    assert batch_log_probs[4:] == pytest.approx(
        network.log_probabilities(np.arange(4, 9), np.array([0, 5])), abs=1e-5
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    batch = rng.integers(0, NUM_SYMBOLS, 300), np.array([0, 100, 300])
    for _ in range(5):
        step = rng.normal(0, 1e-3, len(network.parameters))
        network_plus, network_minus = (
            ContextWindowNetwork(network.frequencies, network.parameters + sign * step)
            for sign in (1, -1)
        )
        loss_delta = (
            network_minus.log_probabilities(*batch)
            - network_plus.log_probabilities(*batch)
        ).sum() / 2
        assert network.gradient(*batch) @ step == pytest.approx(
            loss_delta, rel=0.01, abs=1e-4
        )


@pytest.mark.parametrize("lengths", [[], [1], [0, 1, 2, 0, 3, 5000, 1, 0]])
def test_log_probabilities_match_reference(network, lengths):
    batch = np.random.default_rng(2).integers(0, NUM_SYMBOLS, sum(lengths)), np.cumsum(
        [0, *lengths]
    )
    assert network.log_probabilities(*batch) == pytest.approx(
        reference_log_probabilities(network, *batch), abs=1e-5
    )


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("layer", [2, 3])
@pytest.mark.parametrize("shift", [-200, -100, -50, 50, 85, 200])
def test_probabilities_and_gradient_are_invariant_to_large_logit_shifts(
    network, layer, shift
):
    batch = np.random.default_rng(3).integers(0, NUM_SYMBOLS, 300), np.array([0, 300])
    shifted = ContextWindowNetwork(network.frequencies, network.parameters)
    shifted._layers(shifted.parameters)[layer][:, -1] += shift
    assert shifted.log_probabilities(*batch) == pytest.approx(
        network.log_probabilities(*batch), abs=1e-4
    )
    assert shifted.gradient(*batch) == pytest.approx(network.gradient(*batch), abs=1e-3)


def test_batch_gradient_equals_sum_of_per_sequence_gradients(network):
    # The later sequences lack most classes, which would expose stale state from an earlier batch.
    sequences = [
        np.random.default_rng(seed).integers(0, NUM_SYMBOLS if seed < 8 else 3, 500)
        for seed in range(12)
    ]
    expected = sum(
        network.gradient(sequence, np.array([0, 500])) for sequence in sequences
    )
    assert network.gradient(
        np.concatenate(sequences), np.arange(13) * 500
    ) == pytest.approx(expected, rel=1e-4, abs=1e-2)


def test_training_applies_adagrad_update_to_every_parameter():
    batch = np.random.default_rng(4).integers(0, 5000, 3000), np.array([0, 3000])
    trained = ContextWindowNetwork(np.ones(5000))
    expected = ContextWindowNetwork(np.ones(5000))
    squared_gradient_sum = 1
    assert trained.train(iter([batch] * 2), 0.05) == 6000
    for _ in range(2):
        gradient = expected.gradient(*batch)
        squared_gradient_sum += gradient**2
        expected.parameters -= 0.05 * gradient / np.sqrt(squared_gradient_sum)
    np.testing.assert_allclose(trained.parameters, expected.parameters, atol=1e-3)


def test_scoring_rare_symbols_uses_bounded_memory():
    network = ContextWindowNetwork(1e6 / np.arange(1, 8705) ** 2)
    assert (
        measure_peak_memory(
            network.log_probabilities, np.full(8192, 8703), np.array([0, 8192])
        )
        < 4 << 20
    )


def test_training_steps_do_not_copy_parameters():
    network = ContextWindowNetwork(np.ones(50_000))
    batch = np.random.default_rng(5).integers(0, 50_000, 8192), np.array([0, 8192])
    # The gradient and the squared-gradient accumulator are each as large as the parameters.
    assert (
        measure_peak_memory(network.train, iter([batch]), 0.2)
        < 3.5 * network.parameters.nbytes
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_words_and_gibberish(
    spark, monkeypatch
):
    monkeypatch.setattr(pseudo_likelihood, "_TEAM_SIZE", 2)
    corpus = documents(
        spark,
        [" ".join(generate_sentences(seed)) for seed in range(4000)] + EDGE_CASE_TEXTS,
    ).repartition(3)
    model = fit_language_model(with_conflicting_columns(corpus))
    words = generate_sentences(9999)
    # Synthetic test data, deliberately corrupted.
    shuffled = random.Random(0).sample(words, len(words))
    gibberish = [f"zq{word}xk" for word in words]
    texts = [
        " ".join(tokens)
        for tokens in (
            words,
            shuffled,
            gibberish,
            words,
            generate_sentences(1, 300_000),
        )
    ] + [None, " "]
    scores = collect_by_doc_id(
        score_documents(with_conflicting_columns(documents(spark, texts)), model)
    )
    natural_ppl, shuffled_ppl, gibberish_ppl, duplicate_ppl, long_ppl = (
        scores[doc_id].pseudo_perplexity for doc_id in range(5)
    )
    assert (
        natural_ppl < 5
        and 30 < shuffled_ppl < gibberish_ppl
        and duplicate_ppl == pytest.approx(natural_ppl)
        and long_ppl < 5
    )
    assert scores[4].n_tokens == 300_000 and scores[5][1:] == scores[6][1:] == (
        0,
        0.0,
        None,
    )


def test_out_of_vocabulary_words_are_predicted_from_bidirectional_context(spark):
    # Synthetic test phrases. Only the one-letter words are frequent enough to get a whole-word symbol.
    phrases = ["a a stone x x", "b b sugar x x", "x x plum a a", "x x pear b b"]
    docs = documents(
        spark,
        [
            " ".join(np.random.default_rng(seed).choice(phrases, 200))
            for seed in range(200)
        ],
    )
    model = fit_language_model(docs.coalesce(2), vocabulary_size=3)
    texts = [
        "a a stone x x b b sugar x x",
        "a a sugar x x b b stone x x",
        "x x plum a a x x pear b b",
        "x x pear a a x x plum b b",
    ]
    rows = score_documents(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [row.n_tokens for row in rows] == [10] * 4
    for original, swapped in (rows[:2], rows[2:]):
        assert original.pseudo_log_likelihood > swapped.pseudo_log_likelihood + 1


def test_lexicon_encoding_is_lossless(spark):
    docs = documents(
        spark, [generate_text(seed, 100, vocabulary=500) for seed in range(20)]
    )
    lexicon = fit_language_model(docs, vocabulary_size=50, parts=1).lexicon
    symbol_bytes = [b" " + token for token in lexicon.tokens.to_pylist()]
    symbol_bytes += [
        b" " * (piece >> 40) + piece.to_bytes(8, "little")[: piece >> 32 & 255]
        for piece in lexicon.pieces.tolist()
    ]
    bytes_by_symbol = dict(zip(lexicon.symbols, symbol_bytes))
    words = pseudo_likelihood._tokens(
        pa.array(
            [
                generate_text(99, 300),
                generate_text(98, 300).replace(" ", "é"),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    symbols, offsets = lexicon.encode(words)
    for doc_symbols, word_ids in zip(
        np.split(symbols, offsets), np.split(words.ids, words.offsets), strict=True
    ):
        assert (
            b"".join(map(bytes_by_symbol.get, doc_symbols)).split(b" ")[1:]
            == words.vocabulary.take(word_ids).to_pylist()
        )
