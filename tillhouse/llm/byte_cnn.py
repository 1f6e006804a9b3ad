"""A small byte-level CNN text classifier and its training loop, implemented in NumPy.

Each chunk is convolved and max-pooled. A hidden layer reads the pooled activations, which capture
both the presence and absence of patterns, such as low variety in repetitive text. Its output is
averaged over all chunks of the text and mapped to a single probability.
"""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.chunks import Chunks

CHUNK_BYTES = 256
OVERLAP_BYTES = 16

_FILTER_BYTES, _FILTERS, _HIDDEN = 4, 32, 32
_CHUNKS_PER_BATCH = 16
_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 32, 4
_LEARNING_RATE = 0.02


@dataclass
class ByteConvNet:
    filters: np.ndarray  # axes: (kernel offset, byte value, filter)
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteConvNet":
        """Initialise a network that predicts 0.5 for every text."""
        filters = rng.normal(scale=0.5, size=(_FILTER_BYTES, 256, _FILTERS))
        hidden = rng.normal(scale=_FILTERS**-0.5, size=(_FILTERS, _HIDDEN))
        # Shift the weights so that max-pooled activations start near zero for typical text.
        filters = (filters - 0.5).astype(np.float32)
        return cls(filters, hidden, np.zeros(_HIDDEN), np.zeros(_HIDDEN), np.zeros(1))

    @classmethod
    def train(
        cls, examples: list[np.ndarray], labels: np.ndarray, steps: int
    ) -> "ByteConvNet":
        """Minimise log loss with Adam. Each example is one text's chunks, subsampled per step."""
        rng = np.random.default_rng(0)
        model = cls.untrained(rng)
        weights = vars(model)
        first_moments = dict.fromkeys(weights, 0.0)
        second_moments = dict.fromkeys(weights, 0.0)
        for step in range(1, steps + 1 if examples else 0):
            batch_indices = rng.integers(len(examples), size=_TEXTS_PER_STEP)
            batch = [
                rng.permutation(examples[i])[:_CHUNKS_PER_TEXT] for i in batch_indices
            ]
            chunks = Chunks(np.vstack(batch), np.array([len(rows) for rows in batch]))
            lr = _LEARNING_RATE * (1 - step / (steps + 1))
            lr *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for name, gradient in model.gradients(
                chunks, labels[batch_indices]
            ).items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
                weights[name] -= (
                    lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
                )
        return model

    def probabilities(self, chunks: Chunks) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        pooled = [
            self._responses(batch).max(axis=0)
            for batch in chunks.slabs(_CHUNKS_PER_BATCH)
        ]
        return self._combine(np.vstack(pooled), chunks)[-1]

    def gradients(self, chunks: Chunks, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradient of the mean log loss with respect to each weight array."""
        feature_maps = self._responses(chunks.rows)
        pooled = feature_maps.max(axis=0)
        max_positions = feature_maps.argmax(axis=0)
        activations, features, probabilities = self._combine(pooled, chunks)

        grad_logits = (probabilities - labels) / len(labels)
        grad_chunks = grad_logits.repeat(chunks.counts) * chunks.shares
        grad_hidden = np.outer(grad_chunks, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling routes the gradient only to the bytes in each filter's argmax window.
        grad_filters = np.zeros(self.filters.shape)
        for offset, grad_slice in enumerate(grad_filters):
            byte_values = np.take_along_axis(
                chunks.rows, max_positions + offset, axis=1
            )
            np.add.at(
                grad_slice, (byte_values, np.arange(grad_slice.shape[1])), grad_pooled
            )
        return {
            "filters": grad_filters,
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": features.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _responses(self, rows: np.ndarray) -> np.ndarray:
        """Convolve one-hot bytes by summing weight lookups. Axes are (position, chunk, filter)."""
        n_positions = rows.shape[1] - len(self.filters) + 1
        byte_values = rows.T.astype(np.intp, order="C")
        feature_maps = self.filters[0].take(byte_values[:n_positions], axis=0)
        for offset in range(1, len(self.filters)):
            feature_maps += self.filters[offset].take(
                byte_values[offset : offset + n_positions], axis=0
            )
        return feature_maps

    def _combine(self, pooled: np.ndarray, chunks: Chunks) -> tuple[np.ndarray, ...]:
        activations = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        features = chunks.sum_by_text(activations * chunks.shares[:, None])
        logits = features @ self.output + self.output_bias
        return activations, features, 0.5 + 0.5 * np.tanh(logits / 2)
