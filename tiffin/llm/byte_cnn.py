"""A small convolutional classifier on raw bytes, based on Kim (2014), with training and inference in NumPy.

Filters of several widths are convolved over a window of one-hot bytes, followed by global max pooling and a
softmax layer. With one-hot input, a convolution reduces to a sum of table rows, one per filter position.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

PADDING = b"\0"
_WINDOWS_PER_PASS = 48


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters."""

    window: int = 128
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    steps: int = 500
    batch_size: int = 64
    learning_rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class ByteCnn:
    """Byte-level CNN classifier. ``filters`` holds one array per width, indexed by position, byte and filter."""

    window: int
    filters: tuple[np.ndarray, ...]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_classes: int, config: TrainingConfig, rng: np.random.Generator
    ) -> ByteCnn:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        filters = tuple(
            init_weights(width, 256, config.filters_per_width)
            for width in config.widths
        )
        weights = init_weights(len(filters) * config.filters_per_width, n_classes)
        return cls(config.window, filters, weights, np.zeros(n_classes, np.float32))

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.weights, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each byte window, using small batches that fit in the CPU cache."""
        features = np.empty((len(windows), len(self.weights)), self.weights.dtype)
        for start in range(0, len(windows), _WINDOWS_PER_PASS):
            rows = slice(start, start + _WINDOWS_PER_PASS)
            features[rows] = np.hstack(
                [
                    feature_map.max(axis=0)
                    for feature_map in self._responses(windows[rows])
                ]
            )
        return self._softmax(np.maximum(features, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each of the ``parameters``."""
        feature_maps = list(self._responses(windows))
        features = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logit_grads = self._softmax(features)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        feature_grads = np.hsplit(
            (logit_grads @ self.weights.T) * (features > 0), len(self.filters)
        )

        filter_grads = [np.zeros_like(filter_bank) for filter_bank in self.filters]
        for filter_grad, feature_map, feature_grad in zip(
            filter_grads, feature_maps, feature_grads, strict=True
        ):
            max_positions = feature_map.argmax(axis=0)
            for position, table in enumerate(filter_grad):
                input_bytes = np.take_along_axis(
                    windows, max_positions + position, axis=1
                )
                np.add.at(table, (input_bytes, np.arange(table.shape[1])), feature_grad)
        return [*filter_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def _responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one feature map per filter width, with shape (positions, windows, filters)."""
        columns = np.ascontiguousarray(windows.T, np.intp)
        for filter_bank in self.filters:
            n_positions = self.window - len(filter_bank) + 1
            feature_map = filter_bank[0].take(columns[:n_positions], axis=0)
            for position in range(1, len(filter_bank)):
                feature_map += filter_bank[position].take(
                    columns[position : position + n_positions], axis=0
                )
            yield feature_map

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(texts_by_class: Sequence[Sequence[bytes]], config: TrainingConfig) -> ByteCnn:
    """Train a network with Adam on windows sampled uniformly across classes. Training is deterministic."""
    rng = np.random.default_rng(config.seed)
    network = ByteCnn.untrained(len(texts_by_class), config, rng)
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter))
        for parameter in network.parameters
    ]
    for step in range(1, config.steps + 1):
        labels = rng.integers(len(texts_by_class), size=config.batch_size)
        batch_bytes = b"".join(
            _sample_window(texts_by_class[label], config.window, rng)
            for label in labels
        )
        gradients = network.gradients(
            np.frombuffer(batch_bytes, np.uint8).reshape(-1, config.window), labels
        )
        step_size = config.learning_rate * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        for parameter, gradient, (first_moment, second_moment) in zip(
            network.parameters, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _sample_window(
    texts: Sequence[bytes], window_size: int, rng: np.random.Generator
) -> bytes:
    """Sample a random window. About a third are truncated and padded to mimic the last window of a text."""
    text = texts[rng.integers(len(texts))]
    length = min(rng.integers(window_size // 8, 3 * window_size), window_size)
    start = rng.integers(max(len(text) - length, 0) + 1)
    return text[start : start + length].ljust(window_size, PADDING)
