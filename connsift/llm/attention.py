"""A causal self-attention language model in NumPy, small enough to train on every token of a corpus.

A single attention layer, with a learned relative position bias and a residual connection, predicts the
class of the next subword. Within a class, subword probabilities come from corpus frequencies. A softmax
over the full vocabulary would be hundreds of times more expensive.
"""

import math
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from connsift.llm.batches import offsets_to_segment_ids, concat_ranges, segment_sums

WIDTH = 16
CLASSES = 64
# The most frequent subwords get their own embedding; the rest share the second half of the table.
EMBEDDINGS = 2_048
# Scoring windows overlap, so tokens past the first window have at least WINDOW - STRIDE + 1 tokens of context.
WINDOW = 32
STRIDE = 24
BATCH_WINDOWS = 96

_PARAM_SHAPES = {
    "embedding": (EMBEDDINGS, WIDTH),
    "query": (WIDTH, WIDTH),
    "value": (WIDTH, WIDTH),
    "distance": (WINDOW,),
    "output": (WIDTH, -1),
}
_PARAM_OFFSETS = list(accumulate(map(math.prod, _PARAM_SHAPES.values()), initial=0))[
    :-1
]
_EMBEDDING_CELLS = np.arange(EMBEDDINGS * WIDTH).reshape(-1, WIDTH)
_DISTANCES = np.subtract.outer(np.arange(WINDOW), np.arange(WINDOW))
# exp2 is cheaper than exp, so attention scores and logits are converted to base 2.
_BITS_PER_NAT = math.log2(math.e)
_SCORE_LIMIT = 20 * _BITS_PER_NAT
# A matmul over this many tokens is small enough for BLAS to run without repacking.
_PREDICT_BATCH_SIZE = 768
# Without scaling, attention saturates on the first pattern it finds and stops learning.
_QUERY_SCALE = 1 / WIDTH


class _Activations(NamedTuple):
    """Forward-pass activations for a batch of windows. ``inverse`` normalises each ``attention`` row to sum to 1."""

    embedded: np.ndarray
    queries: np.ndarray
    values: np.ndarray
    attention: np.ndarray
    inverse: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """A flat weight vector, plus each subword id's embedding row, class and within-class log probability."""

    weights: np.ndarray
    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, sorted_ids: np.ndarray, seed: int
    ) -> "AttentionModel":
        """Initialise a model that predicts the unigram distribution of ``counts``. The alphabetically ordered
        ``sorted_ids`` are split into classes of roughly equal frequency, which groups subwords by prefix.
        """
        probs = (counts + 0.5) / (counts + 0.5).sum()
        midpoints = probs[sorted_ids].cumsum() - probs[sorted_ids] / 2
        classes = np.unique((CLASSES * midpoints).astype(int), return_inverse=True)[1][
            sorted_ids.argsort()
        ]
        class_probs = np.bincount(classes, probs)
        ranks = (-counts).argsort(stable=True).argsort()
        half = EMBEDDINGS // 2

        num_params = (EMBEDDINGS + 2 * WIDTH + len(class_probs)) * WIDTH + WINDOW
        weights = (
            np.random.default_rng(seed)
            .normal(0, WIDTH**-0.5, num_params)
            .astype(np.float32)
        )
        params = _unpack_params(weights)
        params["distance"][:] = -np.log1p(np.arange(WINDOW))
        params["output"][0], params["output"][1:] = np.log(class_probs), 0
        embedding_rows = np.minimum(ranks, half + ranks % half)
        return cls(
            weights, embedding_rows, classes, np.log(probs / class_probs[classes])
        )

    def log_probabilities(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text. Each text must end with the EOS token."""
        params = _unpack_params(self.weights)
        log_probs = self.log_shares[tokens]
        positions, loss_mask = sliding_windows(offsets, STRIDE)
        for start in range(0, len(positions), BATCH_WINDOWS):
            batch = positions[start : start + BATCH_WINDOWS]
            scored_indices = np.flatnonzero(loss_mask[start : start + BATCH_WINDOWS])
            hidden = _attend(params, self._inputs(tokens, batch)).hidden.take(
                scored_indices, axis=0
            )
            target_positions = batch.take(scored_indices)
            odds, totals, target_idx = _predict(
                params, hidden, self.classes.take(tokens.take(target_positions))
            )
            log_probs[target_positions] += np.log(odds.take(target_idx) / totals)
        return segment_sums(log_probs, offsets)

    def gradient(
        self, tokens: np.ndarray, positions: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood of the window tokens selected by ``loss_mask``."""
        params = _unpack_params(self.weights)
        gradient = np.zeros_like(self.weights)
        grads = _unpack_params(gradient)
        inputs = self._inputs(tokens, positions)
        embedded, queries, values, attention, inverse, attended, hidden = _attend(
            params, inputs
        )
        odds, totals, target_idx = _predict(
            params,
            hidden,
            self.classes.take(tokens.take(positions.ravel(), mode="clip")),
        )
        odds.ravel()[target_idx] -= totals
        scale = (
            (loss_mask.ravel() / (totals * int(loss_mask.sum())))
            .repeat(WIDTH)
            .reshape(hidden.shape)
        )
        grads["output"][:] = (hidden * scale).T @ odds
        grad_residual = _flatten(
            odds.reshape(*inputs.shape, -1) @ _contiguous_transpose(params["output"])
        )
        grad_residual *= scale
        grad_residual *= 1 - hidden * hidden

        grad_attended = grad_residual.reshape(values.shape) * inverse
        # Use the constant unit so that the matmul below also subtracts the softmax gradient's mean term.
        grad_attended[..., 0] = -np.einsum("wtd,wtd->wt", grad_attended, attended)
        grad_scores = grad_attended @ _contiguous_transpose(values)
        grad_scores *= attention
        grads["distance"][:] = np.bincount(
            _DISTANCES.clip(0).ravel(), grad_scores.sum(axis=0).ravel()
        )
        grad_queries = _flatten(grad_scores @ embedded)
        grad_values = _flatten(attention.mT @ grad_attended)
        grad_values[:, 0] = 0
        grad_residual += _flatten(grad_scores.mT @ queries)
        for name, grad, factor in (
            ("query", grad_queries, _QUERY_SCALE),
            ("value", grad_values, 1),
        ):
            grads[name][:] = _flatten(embedded).T @ grad * factor
            grad_residual += grad @ _contiguous_transpose(params[name] * factor)
        np.add.at(
            grads["embedding"].ravel(),
            _EMBEDDING_CELLS.take(inputs, axis=0).ravel(),
            grad_residual.ravel(),
        )
        return gradient

    def _inputs(self, tokens: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the embedding row of each preceding token. A text starts from the previous EOS, wrapping around."""
        return self.rows.take(tokens.take(positions - 1, mode="wrap"))


class AdamTrainer:
    """Trains a copy of a model with the Adam optimiser."""

    def __init__(self, model: AttentionModel, learning_rate: float, seed: int) -> None:
        self.model = replace(model, weights=model.weights.copy())
        self.rate = learning_rate
        self._mean, self._square = np.zeros(
            (2, len(model.weights)), model.weights.dtype
        )
        self._steps = 0
        self._random = np.random.default_rng(seed)

    def learn(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        """Train for one pass over the tokens, using shuffled windows."""
        positions, loss_mask = sliding_windows(offsets, WINDOW)
        order = self._random.permutation(len(positions))
        for batch in np.array_split(order, -(-len(order) // BATCH_WINDOWS)):
            # The epsilon stops the moments of unused weights from decaying into slow subnormal floats.
            gradient = (
                self.model.gradient(tokens, positions[batch], loss_mask[batch]) + 1e-15
            )
            self._steps += 1
            self._mean += 0.1 * (gradient - self._mean)
            self._square += 0.01 * (gradient * gradient - self._square)
            step_size = (
                self.rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
            )
            self.model.weights[:] -= (
                step_size * self._mean / (np.sqrt(self._square) + 1e-7)
            )


def sliding_windows(offsets: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the token positions of windows covering each text, and a mask of those no earlier window scores."""
    counts = 1 + np.maximum(0, -((WINDOW - np.diff(offsets)) // stride))
    text_idx = offsets_to_segment_ids(np.append(0, counts.cumsum()))
    window_idx = concat_ranges(0, counts)
    positions = (offsets[text_idx] + stride * window_idx)[:, None] + np.arange(WINDOW)
    is_new = (window_idx == 0)[:, None] | (np.arange(WINDOW) >= WINDOW - stride)
    return positions, is_new & (positions < offsets[text_idx + 1, None])


def _unpack_params(vector: np.ndarray) -> dict[str, np.ndarray]:
    """Return the weight matrices as views into the flat vector, keyed by name."""
    slices = map(slice, _PARAM_OFFSETS, [*_PARAM_OFFSETS[1:], None])
    return {
        name: vector[span].reshape(shape)
        for (name, shape), span in zip(_PARAM_SHAPES.items(), slices)
    }


def _flatten(tensor: np.ndarray) -> np.ndarray:
    return tensor.reshape(-1, tensor.shape[-1])


def _contiguous_transpose(matrices: np.ndarray) -> np.ndarray:
    """Return a transposed copy. Small matmuls are over twice as fast when the right operand is row-major."""
    return np.ascontiguousarray(matrices.mT)


def _attend(params: dict[str, np.ndarray], inputs: np.ndarray) -> _Activations:
    """Apply causal attention to a batch of windows. With a single head, the embeddings can serve as the keys."""
    embedded = params["embedding"].take(inputs, axis=0)
    queries = (_flatten(embedded) @ (params["query"] * _QUERY_SCALE)).reshape(
        embedded.shape
    )
    values = (_flatten(embedded) @ params["value"]).reshape(embedded.shape)
    attention = queries @ _contiguous_transpose(embedded * _BITS_PER_NAT)
    np.exp2(attention.clip(-_SCORE_LIMIT, _SCORE_LIMIT, out=attention), out=attention)
    attention *= np.exp(params["distance"])[_DISTANCES] * (_DISTANCES >= 0)
    # Unit 0 is fixed at 1. In the values it yields the softmax denominator; in the output layer it is the bias.
    values[..., 0] = 1
    attended = attention @ values
    inverse = (1 / attended[..., 0]).repeat(WIDTH).reshape(attended.shape)
    attended *= inverse
    hidden = _flatten(np.tanh(embedded + attended))
    hidden[:, 0] = 1
    return _Activations(embedded, queries, values, attention, inverse, attended, hidden)


def _predict(
    params: dict[str, np.ndarray], hidden: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return unnormalised class probabilities, their row sums, and the flat indices of the target classes."""
    output_weights = params["output"] * _BITS_PER_NAT
    odds = np.empty((len(hidden), output_weights.shape[1]), hidden.dtype)
    for start in range(0, len(hidden), _PREDICT_BATCH_SIZE):
        batch = slice(start, start + _PREDICT_BATCH_SIZE)
        np.exp2(
            np.matmul(hidden[batch], output_weights, out=odds[batch]), out=odds[batch]
        )
    return (
        odds,
        odds @ np.ones(odds.shape[1], odds.dtype),
        np.arange(0, odds.size, odds.shape[1]) + targets,
    )
