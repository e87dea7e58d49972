"""A small character-level CNN that classifies a value together with its left and right context.

Variable-length examples are concatenated into one array, so they are never truncated or padded to a fixed length.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from modelyard.llm.calibration import sigmoid
from modelyard.llm.shards import offsets

# (left context, value, right context), ASCII-encoded.
Example = tuple[bytes, bytes, bytes]

_SYMBOLS = 128
_CHANNELS = 8
_WIDTH = 5
_FILTERS = 16
_REGIONS = 3
_PADDING = bytes(_WIDTH - 1)
_BATCH_SIZE = 64


class _Activations(NamedTuple):
    symbols: np.ndarray
    sizes: np.ndarray
    patches: np.ndarray
    responses: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


class CharNetwork(NamedTuple):
    """Embedding, convolution, ReLU, max and mean pooling over each of the three regions, and a linear output layer."""

    embedding: np.ndarray
    kernels: np.ndarray
    kernel_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, rng: np.random.Generator) -> CharNetwork:
        embedding = rng.normal(0, 0.1, (_SYMBOLS, _CHANNELS))
        # Give characters of the same class similar initial embeddings, so a few examples generalise to the class.
        for channel, predicate in enumerate(
            (str.islower, str.isupper, str.isdigit, str.isspace)
        ):
            embedding[:, channel] += [
                predicate(chr(symbol)) for symbol in range(_SYMBOLS)
            ]
        kernels = rng.normal(0, 0.4, (_WIDTH * _CHANNELS, _FILTERS))
        output = rng.normal(0, 0.05, (_REGIONS, 2, _FILTERS))
        return cls(embedding, kernels, np.zeros(_FILTERS), output, np.zeros(1))

    @classmethod
    def train(
        cls,
        examples: Sequence[Example],
        labels: np.ndarray,
        rng: np.random.Generator,
        steps: int = 300,
    ) -> CharNetwork:
        """Minimise the log loss with Adam on class-balanced batches. `labels` must contain both classes."""
        network = cls.initial(rng)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        first_moments, second_moments = (
            [np.zeros_like(param) for param in network] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_indices = np.concatenate(
                [rng.choice(indices, _BATCH_SIZE // 2) for indices in class_indices]
            )
            gradients = network.gradients(
                [examples[index] for index in batch_indices], labels[batch_indices]
            )
            learning_rate = (
                0.02
                * (1 - step / (steps + 1))
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for param, gradient, first_moment, second_moment in zip(
                network, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    def logits(self, examples: Sequence[Example]) -> np.ndarray:
        batches = (
            examples[start : start + _BATCH_SIZE]
            for start in range(0, len(examples), _BATCH_SIZE)
        )
        return np.concatenate(
            [np.zeros(0), *(self._forward(batch).logits for batch in batches)]
        )

    def _forward(self, examples: Sequence[Example]) -> _Activations:
        data = np.frombuffer(
            _PADDING.join([b"", *map(b"".join, examples), b""]), np.uint8
        )
        symbols = np.lib.stride_tricks.sliding_window_view(data, _WIDTH)
        # Assign each patch to the region of its centre character; adjacent examples split the padding between them.
        sizes = (
            np.array([list(map(len, example)) for example in examples])
            + [_WIDTH // 2, 0, _WIDTH // 2]
        ).ravel()
        patches = self.embedding.take(symbols, axis=0).reshape(len(symbols), -1)
        responses = np.maximum(patches @ self.kernels + self.kernel_bias, 0)
        starts = offsets(sizes)[:-1]
        maxima = np.maximum.reduceat(responses, starts)
        means = np.add.reduceat(responses, starts) / sizes[:, None]
        pooled = np.stack([maxima, means], axis=1)
        logits = (
            pooled.reshape(len(examples), -1) @ self.output.ravel() + self.output_bias
        )
        return _Activations(symbols, sizes, patches, responses, pooled, logits)

    def gradients(
        self, examples: Sequence[Example], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Backpropagate the mean log loss and return the gradient of each parameter, in field order."""
        symbols, sizes, patches, responses, pooled, logits = self._forward(examples)
        d_logits = (sigmoid(logits) - labels) / len(labels)
        d_pooled = np.multiply.outer(d_logits, self.output).reshape(pooled.shape)
        is_max = responses == pooled[:, 0].repeat(sizes, axis=0)
        d_max = d_pooled[:, 0] / np.add.reduceat(
            is_max, offsets(sizes)[:-1], dtype=float
        )
        d_mean = d_pooled[:, 1] / sizes[:, None]
        d_responses = (
            is_max * d_max.repeat(sizes, axis=0) + d_mean.repeat(sizes, axis=0)
        ) * (responses > 0)
        d_channels = (d_responses @ self.kernels.T).reshape(-1, _CHANNELS).T
        return [
            np.column_stack(
                [
                    np.bincount(symbols.ravel(), d_channel, _SYMBOLS)
                    for d_channel in d_channels
                ]
            ),
            patches.T @ d_responses,
            d_responses.sum(axis=0),
            (d_logits @ pooled.reshape(len(labels), -1)).reshape(self.output.shape),
            d_logits.sum(keepdims=True),
        ]
