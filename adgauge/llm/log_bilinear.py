"""A log-bilinear trigram model trained with noise-contrastive estimation (NCE).

The two context embeddings are projected to a predicted embedding, and each symbol is scored by the dot
product of that prediction with its target embedding (Mnih and Hinton, 2007). Training only discriminates
between true symbols and noise sampled by frequency, so it never normalises over the alphabet
(Mnih and Teh, 2012). Scoring uses the full softmax and is exact.
"""

from typing import NamedTuple

import numpy as np

from adgauge.llm.linear import sigmoid

EMBEDDING_DIM = 16
NOISE_SAMPLES = 16
# Number of examples that share noise samples, so that noise scores can be computed as matrix products.
NOISE_GROUP_SIZE = 32
BATCH_SIZE = 64 * NOISE_GROUP_SIZE
LEARNING_RATE = 0.1
# Initial value of Adagrad's squared-gradient accumulator. Prevents large updates for rarely seen symbols.
INITIAL_ACCUMULATOR_VALUE = 4.0
CONTEXTS_PER_PRODUCT = 256


class Layers(NamedTuple):
    """Per-layer views into the flat parameter vector."""

    context: np.ndarray
    target: np.ndarray
    mixing: np.ndarray
    bias: np.ndarray

    @classmethod
    def of(cls, parameters: np.ndarray, n_symbols: int) -> "Layers":
        """Split ``parameters`` into layers for an alphabet of size ``n_symbols``."""
        matrices = np.split(
            parameters[:-n_symbols].reshape(-1, EMBEDDING_DIM),
            [n_symbols, 2 * n_symbols],
        )
        return cls(*matrices, parameters[-n_symbols:])

    def embed(self, contexts: np.ndarray) -> np.ndarray:
        """Return the concatenated embeddings of each context's two symbols."""
        return self.context.take(contexts, axis=0).reshape(
            len(contexts), 2 * EMBEDDING_DIM
        )


class LogBilinear(NamedTuple):
    """A model whose scores are relative to the ``noise`` distribution, which it approximates when untrained."""

    noise: np.ndarray
    parameters: np.ndarray

    @classmethod
    def untrained(cls, noise_probs: np.ndarray, seed: int) -> "LogBilinear":
        """Initialise a model with small random embeddings and equal weights for both context positions."""
        embeddings = np.random.default_rng(seed).normal(
            0, 0.05, 2 * len(noise_probs) * EMBEDDING_DIM
        )
        mixing = np.tile(np.eye(EMBEDDING_DIM).ravel(), 2)
        return cls(
            noise_probs,
            np.concatenate([embeddings, mixing, np.zeros(len(noise_probs))]).astype(
                np.float32
            ),
        )


class Trainer:
    """Trains a local copy of a model's ``parameters`` with Adagrad."""

    def __init__(self, model: LogBilinear, rng: np.random.Generator) -> None:
        self.parameters = model.parameters.copy()
        self._noise, self._random = model.noise, rng
        self._curvature = np.full_like(self.parameters, INITIAL_ACCUMULATOR_VALUE)

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Run one training pass in random order, padding the last noise group with repeated examples."""
        order = np.resize(
            self._random.permutation(len(targets)),
            -(-len(targets) // NOISE_GROUP_SIZE) * NOISE_GROUP_SIZE,
        )
        noise_ids = self._random.choice(
            len(self._noise),
            (len(order) // NOISE_GROUP_SIZE, NOISE_SAMPLES),
            p=self._noise,
        )
        contexts = contexts.take(order, axis=0)
        targets = targets[order]
        layers = Layers.of(self.parameters, len(self._noise))
        for start in range(0, len(order), BATCH_SIZE):
            batch = slice(start, start + BATCH_SIZE)
            groups = slice(
                start // NOISE_GROUP_SIZE, (start + BATCH_SIZE) // NOISE_GROUP_SIZE
            )
            gradient = contrastive_gradient(
                layers, contexts[batch], targets[batch], noise_ids[groups]
            )
            self._curvature += gradient * gradient
            self.parameters += LEARNING_RATE * gradient / np.sqrt(self._curvature)


class Scorer:
    """Computes normalised log-probabilities, caching the softmax normaliser for each context."""

    def __init__(self, model: LogBilinear) -> None:
        self._layers = Layers.of(model.parameters, len(model.noise))
        self._bias = (self._layers.bias + np.log(model.noise)).astype(np.float32)
        self._log_sums = np.full(
            (len(model.noise), len(model.noise)), np.nan, np.float32
        )

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target given its context."""
        layers = self._layers
        log_sums = self._log_sums.ravel()
        context_ids = np.ravel_multi_index(contexts.T, self._log_sums.shape)
        uncached_ids = np.unique(context_ids[np.isnan(log_sums[context_ids])])
        for start in range(0, len(uncached_ids), CONTEXTS_PER_PRODUCT):
            batch_ids = uncached_ids[start : start + CONTEXTS_PER_PRODUCT]
            log_sums[batch_ids] = self._log_sum(
                np.column_stack(np.unravel_index(batch_ids, self._log_sums.shape))
            )
        scores = np.einsum(
            "ij,ij->i",
            layers.embed(contexts) @ layers.mixing,
            layers.target.take(targets, axis=0),
        )
        return scores + self._bias[targets] - log_sums[context_ids]

    def _log_sum(self, contexts: np.ndarray) -> np.ndarray:
        scores = (
            self._layers.embed(contexts) @ self._layers.mixing @ self._layers.target.T
        )
        scores += self._bias
        max_scores = scores.max(axis=1)
        scores -= max_scores[:, None]
        return max_scores + np.log(np.exp(scores, out=scores).sum(axis=1))


def contrastive_gradient(
    layers: Layers, contexts: np.ndarray, targets: np.ndarray, noise_ids: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the NCE log-likelihood. ``noise_ids`` has one row of samples per group of targets."""
    context_emb = layers.embed(contexts)
    predicted_emb = context_emb @ layers.mixing
    grouped_emb = predicted_emb.reshape(len(noise_ids), -1, EMBEDDING_DIM)
    target_emb = layers.target.take(targets, axis=0)
    noise_emb = layers.target.take(noise_ids, axis=0)
    bias = layers.bias - float(np.log(noise_ids.shape[1]))

    target_errors = (
        1
        - sigmoid(np.einsum("ij,ij->i", predicted_emb, target_emb) + bias[targets])[
            :, None
        ]
    )
    noise_errors = sigmoid(
        grouped_emb @ noise_emb.mT.copy() + bias[noise_ids][:, None, :]
    )
    predicted_grad = target_errors * target_emb - (noise_errors @ noise_emb).reshape(
        predicted_emb.shape
    )

    n_symbols = len(bias)
    noise_error_sums = np.einsum("gen->gn", noise_errors)
    gradients = Layers(
        context=_sum_by_symbol(contexts, predicted_grad @ layers.mixing.T, n_symbols),
        target=_sum_by_symbol(targets, target_errors * predicted_emb, n_symbols)
        - _sum_by_symbol(noise_ids, noise_errors.mT @ grouped_emb, n_symbols),
        mixing=(context_emb.T @ predicted_grad).ravel(),
        bias=np.bincount(targets, target_errors.ravel(), n_symbols)
        - np.bincount(noise_ids.ravel(), noise_error_sums.ravel(), n_symbols),
    )
    return np.concatenate(gradients, dtype=bias.dtype)


def _sum_by_symbol(
    symbol_ids: np.ndarray, rows: np.ndarray, n_symbols: int
) -> np.ndarray:
    """Sum ``rows`` by symbol into a flat array. Viewing float pairs as complex numbers halves the index lookups."""
    pairs = rows.ravel().view(np.result_type(rows, 1j))
    flat_indices = np.arange(n_symbols * EMBEDDING_DIM // 2).reshape(n_symbols, -1)
    sums = np.zeros(flat_indices.size, pairs.dtype)
    np.add.at(sums, flat_indices.take(symbol_ids, axis=0).ravel(), pairs)
    return sums.view(rows.dtype)
