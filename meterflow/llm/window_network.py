"""A small neural network that predicts a masked symbol from its left and right context.

The context embeddings pass through one hidden layer. The output is a two-level hierarchical softmax, first over classes
of symbols with similar frequency and then within the class, which is exact and much cheaper than a full softmax.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise

import numpy as np

from meterflow.llm.ragged import offsets_to_parent_indices

CONTEXT_RADIUS = 2
_CONTEXT_OFFSETS = np.array(
    [step for step in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1) if step]
)
_EMBEDDING, _HIDDEN, _CLASSES = 8, 16, 32
_BATCH_SIZE = 4096

# Chunk sizes that keep the working set in the CPU cache: layer rows computed at once, logit matrix elements computed
# at once, and symbols sorted together for scoring.
_ROWS, _CELLS, _SORTED = 1024, 49152, 65536

# Softmax denominators between this value and its reciprocal are safe from float32 overflow and underflow.
_MAX_EXP_SUM = 1e25


class ContextWindowNetwork:
    """A network over symbol ids assigned by descending frequency, with all parameters stored in one flat vector.

    The network is initialised to predict the unigram distribution, and training learns the effect of the context.
    """

    def __init__(self, frequencies: np.ndarray, parameters: np.ndarray | None = None):
        self.frequencies = frequencies
        # Give each class an equal share of the square-root frequencies, which minimises the expected cost.
        cumulative_shares = np.cumsum(np.sqrt(frequencies)) / np.sqrt(frequencies).sum()
        self._bounds = np.unique(
            [
                0,
                *np.searchsorted(cumulative_shares, np.arange(1, _CLASSES) / _CLASSES),
                len(frequencies),
            ]
        )
        self._classes = offsets_to_parent_indices(self._bounds).astype(np.uint8)
        # The last embedding is the padding for positions outside the text. The last hidden unit is a bias, fixed at 1.
        self._shapes = [
            (len(frequencies) + 1, _EMBEDDING),
            (len(_CONTEXT_OFFSETS) * _EMBEDDING, _HIDDEN),
            (len(self._bounds) - 1, _HIDDEN),
            (len(frequencies), _HIDDEN),
        ]
        self.parameters = (
            self._initial_parameters()
            if parameters is None
            else parameters.astype(np.float32)
        )

    def log_probabilities(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log-probability of each symbol, given its context within the same text."""
        contexts = self._contexts(symbols, offsets)
        log_probs = np.empty(len(symbols))
        for positions, targets in self._batches(
            np.arange(len(symbols)), symbols, _SORTED
        ):
            for rows in _stretches(len(positions), _BATCH_SIZE):
                log_probs[positions[rows]] = _compute_with_stable_fallback(
                    self._evaluate,
                    contexts.take(positions[rows], axis=0),
                    targets[rows],
                )
        return log_probs

    def gradient(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, the negated sum of ``log_probabilities``."""
        contexts = self._contexts(symbols, offsets)
        total_grad = np.zeros_like(self.parameters)
        batch_grad = np.empty_like(self.parameters)
        for positions, targets in self._batches(
            np.arange(len(symbols)), symbols, _BATCH_SIZE
        ):
            _compute_with_stable_fallback(
                self._differentiate,
                contexts.take(positions, axis=0),
                targets,
                batch_grad,
            )
            total_grad += batch_grad
        return total_grad

    def train(
        self, texts: Iterator[tuple[np.ndarray, np.ndarray]], learning_rate: float
    ) -> int:
        """Train with Adagrad, masking each symbol of ``(symbols, offsets)`` once in random order. Return the symbol count."""
        rng = np.random.default_rng(0)
        squared_grad_sums = np.ones_like(self.parameters)
        n_symbols = 0
        gradient = np.empty_like(squared_grad_sums)
        chunks = [
            (self.parameters[chunk], gradient[chunk], squared_grad_sums[chunk])
            for chunk in _stretches(len(squared_grad_sums), _CELLS)
        ]
        for symbols, offsets in texts:
            contexts = self._contexts(symbols, offsets)
            for positions, targets in self._batches(
                rng.permutation(len(symbols)), symbols, _BATCH_SIZE
            ):
                _compute_with_stable_fallback(
                    self._differentiate,
                    contexts.take(positions, axis=0),
                    targets,
                    gradient,
                )
                for params, grads, accumulator in chunks:
                    accumulator += np.square(grads)
                    grads *= learning_rate
                    grads /= np.sqrt(accumulator)
                    params -= grads
            n_symbols += len(symbols)
        return n_symbols

    def _layers(self, vector: np.ndarray) -> list[np.ndarray]:
        offsets = accumulate(
            (n_rows * n_columns for n_rows, n_columns in self._shapes), initial=0
        )
        return [
            vector[start:stop].reshape(shape)
            for (start, stop), shape in zip(pairwise(offsets), self._shapes)
        ]

    def _initial_parameters(self) -> np.ndarray:
        parameters = np.zeros(
            sum(n_rows * n_columns for n_rows, n_columns in self._shapes), np.float32
        )
        (embeddings, hidden_weights, class_weights, symbol_weights), rng = self._layers(
            parameters
        ), np.random.default_rng(0)
        embeddings[:] = rng.normal(0, 0.2, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, len(hidden_weights) ** -0.5, hidden_weights.shape
        )
        class_weights[:, -1] = np.log(np.bincount(self._classes, self.frequencies))
        symbol_weights[:, -1] = np.log(self.frequencies)
        return parameters

    def _contexts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of context symbols per position, padded at text boundaries."""
        pad_id = len(self.frequencies)
        symbols = symbols.astype(np.min_scalar_type(pad_id))
        contexts = np.stack(
            [np.roll(symbols, -shift) for shift in _CONTEXT_OFFSETS], axis=1
        )
        for column, shift in enumerate(_CONTEXT_OFFSETS):
            pad_positions = offsets[:, None] + np.arange(min(-shift, 0), max(-shift, 0))
            contexts[
                pad_positions[(pad_positions >= 0) & (pad_positions < len(symbols))],
                column,
            ] = pad_id
        return contexts

    def _batches(
        self, positions: np.ndarray, symbols: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of positions and their target symbols, each sorted by class."""
        for rows in _stretches(len(positions), batch_size):
            targets = symbols.take(positions[rows]).astype(np.intp, copy=False)
            class_order = np.argsort(self._classes.take(targets), kind="stable")
            yield positions[rows].take(class_order), targets.take(class_order)

    def _groups(
        self, classes: np.ndarray
    ) -> Iterator[tuple[tuple[int, int], tuple[int, int]]]:
        """Return each class's row range in a sorted batch and its range of symbol ids."""
        class_offsets = np.searchsorted(
            classes, np.arange(len(self._bounds), dtype=classes.dtype)
        )
        return zip(pairwise(class_offsets.tolist()), pairwise(self._bounds.tolist()))

    def _read(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the inputs and hidden activations with one row per example, and the transposed activations."""
        embeddings, hidden_weights, _, _ = self._layers(self.parameters)
        inputs = embeddings.take(contexts.ravel(), axis=0).reshape(len(contexts), -1)
        hidden = np.empty((len(contexts), _HIDDEN), np.float32)
        for rows in _stretches(len(contexts), _ROWS):
            np.tanh(inputs[rows] @ hidden_weights, out=hidden[rows])
        hidden[:, -1] = 1
        # Pad the rows, because a power-of-two stride would cause cache conflict misses.
        hidden_t = np.empty((_HIDDEN, len(contexts) + 16), np.float32)[
            :, : len(contexts)
        ]
        hidden_t[:] = hidden.T
        return inputs, hidden, hidden_t

    def _evaluate(
        self, contexts: np.ndarray, targets: np.ndarray, shifted: bool
    ) -> np.ndarray:
        """Return the log-probabilities of the targets in one batch."""
        _, _, class_weights, symbol_weights = self._layers(self.parameters)
        (_, _, hidden_t), classes = self._read(contexts), self._classes.take(targets)
        log_probs = _log_softmax(
            class_weights, hidden_t, classes.astype(np.intp), shifted
        )
        for (start, stop), (low, high) in self._groups(classes):
            if start < stop:
                rows = slice(start, stop)
                log_probs[rows] += _log_softmax(
                    symbol_weights[low:high],
                    hidden_t[:, rows],
                    targets[rows] - low,
                    shifted,
                )
        return log_probs

    def _differentiate(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        gradient: np.ndarray,
        shifted: bool,
    ) -> None:
        """Overwrite ``gradient`` with the gradient of one batch's negative log-likelihood."""
        _, hidden_weights, class_weights, symbol_weights = self._layers(self.parameters)
        (
            grad_embeddings,
            grad_hidden_weights,
            grad_class_weights,
            grad_symbol_weights,
        ) = self._layers(gradient)
        contexts = contexts.astype(np.intp)
        classes = self._classes.take(targets).astype(np.intp)
        inputs, hidden, hidden_t = self._read(contexts)

        # The exponentiated logits are by far the largest arrays, so normalise the smaller matrices instead.
        class_counts = np.bincount(classes, minlength=len(class_weights))
        block_offsets = (
            self._bounds[:-1] * class_counts + np.cumsum(class_counts) - class_counts
        )
        target_indices = (
            targets * class_counts.take(classes)
            + np.arange(len(targets))
            - block_offsets.take(classes)
        )
        exp_sums = np.empty(len(targets), np.float32)
        grad_hidden = np.empty_like(hidden)
        ones = np.ones(len(symbol_weights), np.float32)
        for (start, stop), (low, high) in self._groups(classes):
            weights = symbol_weights[low:high]
            scores = _compute_logits(weights, hidden_t[:, start:stop], shifted)
            group_exp_sums = ones[low:high].dot(
                np.exp(scores, out=scores), out=exp_sums[start:stop]
            )
            scores.ravel()[target_indices[start:stop]] -= group_exp_sums
            np.matmul(
                scores,
                hidden[start:stop] / group_exp_sums[:, None],
                out=grad_symbol_weights[low:high],
            )
            np.matmul(scores.T, weights, out=grad_hidden[start:stop])
        grad_hidden /= _check_exp_sums(exp_sums, shifted)[:, None]

        class_errors = _compute_logits(class_weights, hidden_t, shifted)
        class_errors /= _check_exp_sums(
            ones[: len(class_errors)] @ np.exp(class_errors, out=class_errors), shifted
        )
        class_errors.ravel()[_cells(classes)] -= 1
        np.matmul(class_errors, hidden, out=grad_class_weights)

        grad_embeddings[:] = grad_hidden_weights[:] = 0
        # Reuse the input buffer for the input gradient. Each chunk is only overwritten after it has been used.
        hidden_weights_t = hidden_weights.T.copy()
        grad_inputs = inputs
        for rows in _stretches(len(targets), _ROWS):
            grad_preactivation = class_errors[:, rows].T @ class_weights
            grad_preactivation += grad_hidden[rows]
            grad_preactivation *= 1 - np.square(hidden[rows])
            grad_hidden_weights += inputs[rows].T @ grad_preactivation
            np.matmul(grad_preactivation, hidden_weights_t, out=grad_inputs[rows])
        _scatter_add_rows(
            grad_embeddings, contexts.ravel(), grad_inputs.reshape(-1, _EMBEDDING)
        )


def _stretches(length: int, chunk_size: int) -> list[slice]:
    return [slice(start, start + chunk_size) for start in range(0, length, chunk_size)]


def _compute_with_stable_fallback(
    compute: Callable, *args: np.ndarray
) -> np.ndarray | None:
    """Compute with raw logits, retrying with the slower max-shifted logits only on a risk of overflow or underflow."""
    try:
        with np.errstate(all="ignore"):
            return compute(*args, shifted=False)
    except FloatingPointError:
        return compute(*args, shifted=True)


def _check_exp_sums(exp_sums: np.ndarray, shifted: bool) -> np.ndarray:
    if not (
        shifted or 1 / _MAX_EXP_SUM < exp_sums.min() <= exp_sums.max() < _MAX_EXP_SUM
    ):
        raise FloatingPointError("the odds are out of range")
    return exp_sums


def _compute_logits(
    weights: np.ndarray, hidden_t: np.ndarray, shifted: bool
) -> np.ndarray:
    """Return the logits with one column per example. If ``shifted``, subtract each column's maximum."""
    logits = weights @ hidden_t
    if shifted:
        logits -= logits.max(axis=0)
    return logits


def _cells(targets: np.ndarray) -> np.ndarray:
    """Return the flat indices of the targets in a matrix with one column per example."""
    return targets * len(targets) + np.arange(len(targets))


def _log_softmax(
    weights: np.ndarray, hidden_t: np.ndarray, targets: np.ndarray, shifted: bool
) -> np.ndarray:
    """Return the log-probabilities of the targets under a softmax over the rows of ``weights``."""
    (target_logits, exp_sums), ones = np.empty((2, len(targets)), np.float32), np.ones(
        len(weights), np.float32
    )
    for rows in _stretches(len(targets), 16 * max(_CELLS // 16 // len(weights), 1)):
        logits = _compute_logits(weights, hidden_t[:, rows], shifted)
        target_logits[rows] = logits.take(_cells(targets[rows]))
        ones.dot(np.exp(logits, out=logits), out=exp_sums[rows])
    return target_logits - np.log(_check_exp_sums(exp_sums, shifted))


def _scatter_add_rows(
    matrix: np.ndarray, row_indices: np.ndarray, updates: np.ndarray
) -> None:
    """Add ``updates`` in place at ``row_indices``, which may repeat. A complex view adds two columns per call."""
    for column, values in zip(
        matrix.view(np.complex64).T, updates.view(np.complex64).T
    ):
        np.add.at(column, row_indices, values)
