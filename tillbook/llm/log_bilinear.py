"""A NumPy log-bilinear language model trained by noise-contrastive estimation (Mnih and Teh 2012).

The embeddings of the two preceding tokens are multiplied by position-specific matrices and summed
into a predicted vector. A token's logit is the dot product of that vector with its target embedding,
plus its bias. Token ids are ordered by frequency, after BOUNDARY_ID and RARE_WORD_ID.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# End-of-text token, also used to pad the context at the start of a text.
BOUNDARY_ID = 0
# Shared id for all words outside the model's vocabulary.
RARE_WORD_ID = 1
FIRST_WORD_ID = 2

DIMENSIONS = 32
# Normalisers are precomputed for contexts containing one of the PRECOMPUTED_TOKENS most frequent
# tokens. The rest are computed on demand, in blocks. Both paths are exact.
PRECOMPUTED_TOKENS = 512
BLOCK_CONTEXTS = 64

BATCH_TOKENS = 4096
# Tokens in a block share their noise samples, so the noise logits are a matrix product.
BLOCK_TOKENS = 32
NOISE_WORDS = 16
LEARNING_RATE = 0.1
BIAS_RATE = 0.01
MATRIX_RATE = 0.005


class Weights(NamedTuple):
    context: np.ndarray
    positions: np.ndarray
    target: np.ndarray
    bias: np.ndarray


def initial_weights(frequencies: np.ndarray) -> Weights:
    """Return initial weights that reproduce the unigram distribution."""
    vocab_size = len(frequencies)
    params = (
        np.random.default_rng(0).normal(0, DIMENSIONS**-0.5, (vocab_size, DIMENSIONS)),
        np.stack([np.eye(DIMENSIONS), np.roll(np.eye(DIMENSIONS), 1, axis=0) / 2]),
        np.zeros((len(frequencies), DIMENSIONS)),
        np.log(frequencies),
    )
    return Weights(*(param.astype(np.float32) for param in params))


def build_contexts(tokens: np.ndarray) -> np.ndarray:
    """Return the two tokens before each position, for concatenated texts ending in BOUNDARY_ID."""
    lag_1 = np.roll(tokens, 1)
    lag_2 = np.where(lag_1 == BOUNDARY_ID, BOUNDARY_ID, np.roll(tokens, 2))
    return np.stack([lag_1, lag_2]).astype(np.intp)


def train(
    start_weights: Weights, tokens: np.ndarray, frequencies: np.ndarray, seed: int
) -> Weights:
    """Run one AdaGrad epoch of noise-contrastive estimation, sampling noise words by frequency."""
    weights = Weights(*(param.copy() for param in start_weights))
    accumulators = [np.ones_like(param) for param in weights]
    learning_rates = (LEARNING_RATE, MATRIX_RATE, LEARNING_RATE, BIAS_RATE)
    log_noise = np.log(NOISE_WORDS * frequencies).astype(np.float32)
    noise_cdf = np.cumsum(frequencies)[:-1]
    contexts = build_contexts(tokens)
    rng = np.random.default_rng(seed)
    # Pad the last block with tokens from the first.
    order = np.resize(
        rng.permutation(len(tokens)), len(tokens) + -len(tokens) % BLOCK_TOKENS
    )

    for start in range(0, len(order), BATCH_TOKENS):
        batch = order[start : start + BATCH_TOKENS]
        noise_ids = noise_cdf.searchsorted(
            rng.random((len(batch) // BLOCK_TOKENS, NOISE_WORDS))
        )
        grads = compute_gradients(
            weights, contexts[:, batch], tokens[batch], noise_ids, log_noise
        )
        for param, grad, accumulator, learning_rate in zip(
            weights, grads, accumulators, learning_rates
        ):
            accumulator += grad * grad
            param += learning_rate * grad / np.sqrt(accumulator)
    return weights


def compute_gradients(
    weights: Weights,
    contexts: np.ndarray,
    tokens: np.ndarray,
    noise_ids: np.ndarray,
    log_noise: np.ndarray,
) -> Weights:
    """Return the log-likelihood gradients for classifying tokens against their block's noise."""
    context_vectors = weights.context[contexts]
    predicted = (context_vectors @ weights.positions).sum(axis=0)
    blocks = predicted.reshape(len(noise_ids), -1, DIMENSIONS)
    true_vectors = weights.target[tokens]
    noise_vectors = weights.target[noise_ids]
    logit_offset = weights.bias - log_noise

    true_error = _sigmoid(
        -np.einsum("td,td->t", predicted, true_vectors) - logit_offset[tokens]
    )[:, None]
    noise_error = -_sigmoid(
        blocks @ noise_vectors.swapaxes(1, 2) + logit_offset[noise_ids][:, None, :]
    )
    predicted_grad = true_error * true_vectors + (noise_error @ noise_vectors).reshape(
        predicted.shape
    )
    noise_grad = (noise_error.swapaxes(1, 2) @ blocks).reshape(-1, DIMENSIONS)

    target_ids = np.concatenate([tokens, noise_ids.ravel()])
    bias_grad = np.concatenate([true_error.ravel(), noise_error.sum(axis=1).ravel()])
    return Weights(
        _sum_by_row(
            weights.context, contexts, predicted_grad @ weights.positions.swapaxes(1, 2)
        ),
        context_vectors.swapaxes(1, 2) @ predicted_grad,
        _sum_by_row(
            weights.target,
            target_ids,
            np.concatenate([true_error * predicted, noise_grad]),
        ),
        _sum_by_row(weights.bias, target_ids, bias_grad),
    )


class Predictor:
    """Computes exactly normalised token probabilities.

    A logit is a sum of one term per context token, so the softmax denominators of all contexts
    containing a frequent token can be precomputed as products of two matrices of exponentials.
    Only distinct pairs of two infrequent tokens need a separate softmax.
    """

    def __init__(self, weights: Weights):
        self._target = weights.target
        self._bias = weights.bias
        self._near, self._far = weights.context @ weights.positions
        self._with_common_far = self._table(self._near, self._far[:PRECOMPUTED_TOKENS])
        self._with_common_near = self._table(self._far, self._near[:PRECOMPUTED_TOKENS])

    def log_probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each token given its context."""
        log_probs = self._bias[tokens] - self._log_normalisers(*contexts)
        for start in range(0, len(tokens), BATCH_TOKENS):
            batch = slice(start, start + BATCH_TOKENS)
            predicted = self._near[contexts[0, batch]] + self._far[contexts[1, batch]]
            log_probs[batch] += np.einsum(
                "td,td->t", predicted, self._target[tokens[batch]]
            )
        return log_probs

    def _table(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Compute the log normaliser for every pairwise sum of vectors from `rows` and `columns`."""
        column_exp_logits, column_shift = _shifted_exp(columns @ self._target.T)
        log_norms = []
        for block in np.array_split(rows, -(-len(rows) // 256)):
            exp_logits, shift = _shifted_exp(block @ self._target.T + self._bias)
            log_norms.append(
                np.log(exp_logits @ column_exp_logits.T) + shift + column_shift.T
            )
        return np.concatenate(log_norms)

    def _log_normalisers(self, near_ids: np.ndarray, far_ids: np.ndarray) -> np.ndarray:
        vocab_size, n_precomputed = self._with_common_far.shape
        is_common_near = near_ids < n_precomputed
        is_common_far = far_ids < n_precomputed
        log_norms = np.empty(len(near_ids), self._bias.dtype)
        log_norms[is_common_near] = self._with_common_near[
            far_ids[is_common_near], near_ids[is_common_near]
        ]
        log_norms[is_common_far] = self._with_common_far[
            near_ids[is_common_far], far_ids[is_common_far]
        ]

        is_uncached = ~(is_common_near | is_common_far)
        pairs, inverse = np.unique(
            near_ids[is_uncached] * vocab_size + far_ids[is_uncached],
            return_inverse=True,
        )
        pair_log_norms = np.empty(len(pairs), log_norms.dtype)
        targets = self._target.T.copy()
        for start in range(0, len(pairs), BLOCK_CONTEXTS):
            block = slice(start, start + BLOCK_CONTEXTS)
            logits = (
                self._near[pairs[block] // vocab_size]
                + self._far[pairs[block] % vocab_size]
            ) @ targets
            logits += self._bias
            exp_logits, shift = _shifted_exp(logits)
            pair_log_norms[block] = np.log(exp_logits.sum(axis=1)) + shift[:, 0]
        log_norms[is_uncached] = pair_log_norms[inverse]
        return log_norms


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _shifted_exp(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Subtract each row's maximum and exponentiate in place. Return the result and the maxima."""
    shift = logits.max(axis=1, keepdims=True)
    logits -= shift
    return np.exp(logits, out=logits), shift


def _sum_by_row(
    template: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Scatter-add `values` at `row_indices` into a zero array shaped like `template`."""
    width = template[0].size
    flat_indices = row_indices.reshape(-1, 1) * width + np.arange(width)
    # An unpickled array has its own copy of its dtype, which makes `add.at` many times slower.
    sums = np.zeros(template.size, template.dtype.type)
    np.add.at(sums, flat_indices.ravel(), values.ravel().view(sums.dtype))
    return sums.reshape(template.shape)
