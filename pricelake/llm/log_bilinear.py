"""A log-bilinear trigram model trained by noise-contrastive estimation (Mnih and Teh, ICML 2012), in NumPy.

The embeddings of the two context symbols are multiplied by their position matrices and summed into a predicted vector.
A symbol's score is the dot product of its output embedding with that vector, plus its bias and log unigram probability.
"""

import math
from functools import cached_property

import numpy as np

_BATCH, _GROUP, _NOISE_SAMPLES = 2048, 32, 12
_LEARNING_RATE = 0.12
_CONTEXTS_PER_MATMUL = 256


class LogBilinear:
    """A model over the symbols of a `unigram` distribution. A trigram is a row of two context symbols and a target."""

    def __init__(
        self, unigram: np.ndarray, dimensions: int, parameters: np.ndarray | None = None
    ):
        self.unigram = unigram
        self.dimensions = dimensions
        self.parameters = (
            self._first_parameters()
            if parameters is None
            else parameters.astype(np.float32)
        )

    def train(
        self, trigrams: np.ndarray, grad_sq_sums: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one shuffled Adagrad pass, updating the squared-gradient accumulator `grad_sq_sums` in place."""
        shuffled = trigrams.take(rng.permutation(len(trigrams)), axis=0)
        n_groups = -(-len(shuffled) // _GROUP)
        noise = np.repeat(
            np.arange(len(self.unigram)),
            rng.multinomial(n_groups * _NOISE_SAMPLES, self.unigram),
        )
        noise = rng.permutation(noise).reshape(n_groups, _NOISE_SAMPLES)
        # Pad the last group by wrapping around to the first shuffled trigrams.
        shuffled = np.resize(shuffled, (n_groups * _GROUP, 3))
        for start in range(0, len(shuffled), _BATCH):
            end = start + _BATCH
            gradient = self.gradient(
                shuffled[start:end], noise[start // _GROUP : end // _GROUP]
            )
            grad_sq_sums += gradient * gradient
            self.parameters -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sums)

    def gradient(self, trigrams: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Compute the gradient of the NCE loss. Each group of trigrams shares one row of `noise` samples."""
        inputs, positions, outputs, biases = self._parts(self.parameters)
        contexts, targets, (n_groups, n_samples) = (
            trigrams[:, :2],
            trigrams[:, 2],
            noise.shape,
        )
        context_vecs = inputs.take(contexts, axis=0).reshape(len(trigrams), -1)
        predicted = context_vecs @ positions
        target_vecs = outputs.take(targets, axis=0)
        noise_vecs = outputs.take(noise, axis=0)
        grouped = predicted.reshape(n_groups, -1, self.dimensions)
        # Noise is sampled from the unigram distribution, so the unigram term in the score cancels out.
        target_logits = (
            np.einsum("nd,nd->n", predicted, target_vecs)
            + biases[targets]
            - math.log(n_samples)
        )
        noise_logits = (
            grouped @ noise_vecs.transpose(0, 2, 1)
            + (biases[noise] - math.log(n_samples))[:, None]
        )
        grad_target_logits = -_sigmoid(-target_logits)[:, None]
        grad_noise_logits = _sigmoid(noise_logits)
        grad_predicted = grad_target_logits * target_vecs + (
            grad_noise_logits @ noise_vecs
        ).reshape(predicted.shape)

        gradient = np.zeros_like(self.parameters)
        grad_inputs, grad_positions, grad_outputs, grad_biases = self._parts(gradient)
        grad_positions += context_vecs.T @ grad_predicted
        _scatter_add(grad_inputs, contexts, grad_predicted @ positions.T)
        _scatter_add(grad_outputs, targets, grad_target_logits * predicted)
        _scatter_add(
            grad_outputs, noise, grad_noise_logits.transpose(0, 2, 1) @ grouped
        )
        np.add.at(grad_biases, targets, grad_target_logits.ravel())
        np.add.at(grad_biases, noise.ravel(), grad_noise_logits.sum(axis=1).ravel())
        return gradient

    def log_probabilities(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target symbol, normalised over all symbols.

        Normalisers are computed with batched matrix products and cached per context, so do not train afterwards.
        """
        _, _, outputs, biases = self._parts(self.parameters)
        biases = biases + np.log(self.unigram).astype(np.float32)
        context_ids = trigrams[:, 0] * len(self.unigram) + trigrams[:, 1]
        uncached_ids = np.unique(context_ids[np.isnan(self._normalisers[context_ids])])
        for start in range(0, len(uncached_ids), _CONTEXTS_PER_MATMUL):
            batch_ids = uncached_ids[start : start + _CONTEXTS_PER_MATMUL]
            scores = (
                self._predicted(
                    np.column_stack(np.divmod(batch_ids, len(self.unigram)))
                )
                @ outputs.T
                + biases
            )
            max_scores = scores.max(axis=1, keepdims=True)
            self._normalisers[batch_ids] = (
                np.log(np.exp(scores - max_scores).sum(axis=1)) + max_scores[:, 0]
            )
        targets = trigrams[:, 2]
        scores = np.einsum(
            "nd,nd->n", self._predicted(trigrams[:, :2]), outputs.take(targets, axis=0)
        )
        return np.minimum(scores + biases[targets] - self._normalisers[context_ids], 0)

    @cached_property
    def _normalisers(self) -> np.ndarray:
        return np.full(len(self.unigram) ** 2, np.nan, np.float32)

    def _predicted(self, contexts: np.ndarray) -> np.ndarray:
        inputs, positions, _, _ = self._parts(self.parameters)
        return inputs.take(contexts, axis=0).reshape(len(contexts), -1) @ positions

    def _parts(self, flat: np.ndarray) -> list[np.ndarray]:
        """Split `flat` into views: input embeddings, the two stacked position matrices, output embeddings, biases."""
        n_symbols = len(self.unigram)
        matrices = np.split(
            flat[:-n_symbols].reshape(-1, self.dimensions),
            [n_symbols, n_symbols + 2 * self.dimensions],
        )
        return [*matrices, flat[-n_symbols:]]

    def _first_parameters(self) -> np.ndarray:
        embeddings = np.random.default_rng(0).normal(
            0, 0.05, len(self.unigram) * self.dimensions
        )
        positions = np.tile(np.eye(self.dimensions).ravel(), 2) / 2
        return np.concatenate(
            [embeddings, positions, embeddings, np.zeros(len(self.unigram))],
            dtype=np.float32,
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(logits, -30)))


def _scatter_add(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add vectors to rows of `table` in place, accumulating repeated rows. `ufunc.at` is only fast on flat arrays."""
    flat_indices = np.arange(table.size).reshape(table.shape).take(row_indices, axis=0)
    np.add.at(table.reshape(-1), flat_indices.ravel(), values.ravel())
