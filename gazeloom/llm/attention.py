"""A small causal self-attention language model with manual backpropagation.

One head attends over a window of embeddings, with a learned bias for each pair of positions. With a
single head, the query and key projections combine into one matrix. The softmax is class-factored (Goodman 2001):
the network predicts the next token's class, and corpus counts give the token's probability within that class.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gazeloom.llm.tasks import lengths_to_offsets

# Small enough for a batch's activations to fit in the CPU cache.
BATCH_TOKENS = 1_920
_MAX_ATTENTION_LOGIT = 30


class Weights(NamedTuple):
    """Views into a flat parameter vector, with the embeddings last. The last column of ``output`` is its bias."""

    query_key: np.ndarray
    position_bias: np.ndarray
    value: np.ndarray
    output: np.ndarray
    embeddings: np.ndarray


class Windows(NamedTuple):
    """Token windows and their loss mask. Each token after the first is predicted from the preceding tokens."""

    tokens: np.ndarray
    counted: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, doc_offsets: np.ndarray, length: int, overlap: int
    ) -> Windows:
        """Split EOS-terminated documents into windows, reusing EOS as BOS. Each token is unmasked in exactly one window."""
        stride = length - overlap
        n_windows = np.maximum(1, -(-(np.diff(doc_offsets) - overlap) // stride))
        doc_indices = np.repeat(np.arange(len(n_windows)), n_windows)
        window_offsets = (
            np.arange(len(doc_indices)) - lengths_to_offsets(n_windows)[doc_indices]
        ) * stride
        starts = doc_offsets[doc_indices] + window_offsets
        positions = np.arange(length)
        padded_ids = np.concatenate([ids[-1:], ids, np.zeros(length, ids.dtype)])
        loss_mask = positions < (doc_offsets[doc_indices + 1] - starts)[:, None]
        loss_mask[window_offsets > 0, :overlap] = False
        return cls(sliding_window_view(padded_ids, length + 1)[starts], loss_mask)


class _Activations(NamedTuple):
    embedded: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    context: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


@dataclass(frozen=True)
class Network:
    """The model architecture: token-to-class mapping, embedding dimension and context window length."""

    token_class: np.ndarray
    width: int
    window: int

    def weights(self, parameters: np.ndarray) -> Weights:
        shapes = self._shapes()
        parts = np.split(
            parameters, lengths_to_offsets(list(map(math.prod, shapes)))[1:-1]
        )
        return Weights(*[part.reshape(shape) for part, shape in zip(parts, shapes)])

    def initial(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Initialise parameters to predict the class priors for any context, with attention biased to recent tokens."""
        n_parameters = sum(map(math.prod, self._shapes()))
        parameters = (
            np.random.default_rng(seed).normal(0, 0.1, n_parameters).astype(np.float32)
        )
        weights = self.weights(parameters)
        positions = np.arange(self.window)
        weights.position_bias[:] = -0.1 * np.abs(positions - positions[:, None])
        weights.output[:] = 0
        weights.output[:, -1] = np.log(class_priors)
        return parameters

    def log_chances(self, weights: Weights, tokens: np.ndarray) -> np.ndarray:
        """Return the log probability of each token's class, excluding the first token of each window."""
        batch_size = max(1, BATCH_TOKENS // self.window)
        log_probs = []
        for start in range(0, len(tokens), batch_size):
            batch = tokens[start : start + batch_size]
            exp_logits = self._forward(weights, batch[:, :-1]).odds
            log_probs.append(
                np.log(exp_logits.take(self._targets(batch)) / exp_logits.sum(axis=0))
            )
        return np.concatenate(log_probs).reshape(len(tokens), self.window)

    def gradients(
        self, weights: Weights, tokens: np.ndarray, loss_mask: np.ndarray
    ) -> Weights:
        """Compute gradients of the mean cross-entropy. Embedding gradients are per input token, not yet summed by id."""
        embedded, keys, queries, attention, context, hidden, d_logits = self._forward(
            weights, tokens[:, :-1]
        )
        loss_weights = loss_mask.ravel() / np.float32(np.count_nonzero(loss_mask))
        d_logits *= loss_weights / d_logits.sum(axis=0)
        d_logits.ravel()[self._targets(tokens)] -= loss_weights

        d_preactivation = d_logits.T @ weights.output
        d_preactivation *= 1 - hidden * hidden
        d_context = (d_preactivation @ _batch_transpose(weights.value)).reshape(
            embedded.shape
        )
        d_scores = d_context @ keys
        d_scores *= attention
        d_scores -= attention * _row_sums(d_scores)
        d_queries = _flatten_to_2d(d_scores @ embedded)
        d_embedded = d_queries @ _batch_transpose(weights.query_key)
        for branch_grad in (
            d_preactivation,
            attention.mT @ d_context,
            d_scores.mT @ queries,
        ):
            d_embedded += _flatten_to_2d(branch_grad)
        return Weights(
            query_key=_flatten_to_2d(embedded).T @ d_queries,
            position_bias=d_scores.sum(axis=0),
            value=context.T @ d_preactivation,
            output=d_logits @ hidden,
            embeddings=d_embedded,
        )

    def train(
        self, parameters: np.ndarray, windows: Windows, step: float, seed: int
    ) -> None:
        """Run one AdaGrad epoch over the shuffled windows, in place. Each batch updates only the embeddings it uses."""
        weights = self.weights(parameters)
        sum_squares = np.full_like(parameters, 1e-7)
        n_dense = len(parameters) - weights.embeddings.size
        embedding_sum_squares = self.weights(sum_squares).embeddings
        sum_squares[:n_dense] = 1e-3
        # The full learning rate on these matrices would immediately saturate the attention and the hidden units.
        learning_rates = np.full_like(parameters, step)
        self.weights(learning_rates).query_key[:] /= 4 * self.width
        self.weights(learning_rates).value[:] /= math.sqrt(self.width)
        order = np.random.default_rng(seed).permutation(len(windows.tokens))
        tokens = windows.tokens[order]
        loss_mask = windows.counted[order]
        batch_size = max(1, BATCH_TOKENS // self.window)
        flat_indices = np.arange(batch_size * self.window * self.width).reshape(
            -1, self.width
        )
        id_to_index = np.zeros(len(self.token_class), np.intp)
        for start in range(0, len(tokens), batch_size):
            batch = slice(start, start + batch_size)
            *dense_grads, token_grads = self.gradients(
                weights, tokens[batch], loss_mask[batch]
            )
            grad = np.concatenate(dense_grads, axis=None)
            sum_squares[:n_dense] += grad * grad
            parameters[:n_dense] -= (
                learning_rates[:n_dense] * grad / np.sqrt(sum_squares[:n_dense])
            )

            input_ids = tokens[batch, :-1].astype(np.intp).ravel()
            id_to_index[input_ids] = positions = np.arange(len(input_ids))
            unique_ids = input_ids.compress(id_to_index[input_ids] == positions)
            id_to_index[unique_ids] = positions[: len(unique_ids)]
            grad = np.zeros((len(unique_ids), self.width), parameters.dtype)
            np.add.at(
                grad.ravel(),
                flat_indices.take(id_to_index[input_ids], axis=0).ravel(),
                token_grads.ravel(),
            )
            embedding_sum_squares[unique_ids] = updated_sum_squares = (
                embedding_sum_squares.take(unique_ids, axis=0) + grad * grad
            )
            weights.embeddings[unique_ids] = weights.embeddings.take(
                unique_ids, axis=0
            ) - step * grad / np.sqrt(updated_sum_squares)

    def _shapes(self) -> list[tuple[int, int]]:
        width = self.width
        window = self.window
        n_classes = int(self.token_class.max()) + 1
        return [
            (width, width),
            (window, window),
            (width, width),
            (n_classes, width),
            (len(self.token_class), width),
        ]

    def _targets(self, tokens: np.ndarray) -> np.ndarray:
        """Return the index of each target token's class in a flattened (classes, positions) matrix."""
        classes = self.token_class.take(tokens[:, 1:]).ravel()
        return classes * len(classes) + np.arange(len(classes))

    def _forward(self, weights: Weights, input_ids: np.ndarray) -> _Activations:
        embedded = weights.embeddings.take(input_ids, axis=0)
        queries = (_flatten_to_2d(embedded) @ weights.query_key).reshape(embedded.shape)
        keys = _batch_transpose(embedded)
        attention = queries @ keys
        np.clip(attention, -_MAX_ATTENTION_LOGIT, _MAX_ATTENTION_LOGIT, out=attention)
        np.exp(attention, out=attention)
        attention *= np.tril(np.exp(weights.position_bias))
        attention /= _row_sums(attention)

        context = _flatten_to_2d(attention @ embedded)
        hidden = context @ weights.value
        hidden += _flatten_to_2d(embedded)
        np.tanh(hidden, out=hidden)
        hidden[:, -1] = 1
        logits = weights.output @ _batch_transpose(hidden)
        return _Activations(
            embedded,
            keys,
            queries,
            attention,
            context,
            hidden,
            np.exp(logits, out=logits),
        )


def _flatten_to_2d(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _batch_transpose(matrices: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrices.mT)


def _row_sums(matrices: np.ndarray) -> np.ndarray:
    """Return row sums in the input's shape. For such short rows, one matmul is faster than summing and broadcasting."""
    return (
        _flatten_to_2d(matrices) @ np.ones(matrices.shape[1:], matrices.dtype)
    ).reshape(matrices.shape)
