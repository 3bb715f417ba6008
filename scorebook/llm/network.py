"""A two-layer MLP for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_STEPS = 1500
_BATCH_ROWS = 128
_LEARNING_RATE = 0.003
_WEIGHT_DECAY = 0.001
_CALIBRATION_FOLDS = 5
_TEMPERATURES = np.geomspace(0.5, 8, 41)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one ReLU layer and one output. ``weights`` holds both layers' weights and biases."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._forward(features)[2]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with weight decay, in the same order as ``weights``."""
        hidden_weights, _, output_weights, _ = self.weights
        inputs, hidden, logits = self._forward(features)
        output_grad = (_sigmoid(logits) - labels) / len(labels)
        hidden_grad = np.outer(output_grad, output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_grad + _WEIGHT_DECAY * hidden_weights,
            hidden_grad.sum(axis=0),
            hidden.T @ output_grad + _WEIGHT_DECAY * output_weights,
            output_grad.sum(keepdims=True),
        ]


def _train_adam(
    network: Network, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Update the weights in place using Adam on random mini-batches."""
    first_moments = [np.zeros_like(weight) for weight in network.weights]
    second_moments = [np.zeros_like(weight) for weight in network.weights]
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = network.gradients(features[batch_indices], labels[batch_indices])
        for weight, first_moment, second_moment, gradient in zip(
            network.weights, first_moments, second_moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises log loss, using Platt's label smoothing for small samples."""
    if not len(labels):
        return 1.0
    num_positives = labels.sum()
    targets = np.where(
        labels > 0,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train a network, holding out every fifth row for calibration. With no training rows, it always predicts 0.5."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    hidden_weights = rng.normal(
        0, 0.5 / np.sqrt(num_features), (num_features, _HIDDEN_UNITS)
    )
    weights = [
        hidden_weights,
        np.zeros(_HIDDEN_UNITS),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(1),
    ]
    if not len(labels):
        return Network(np.zeros(num_features), np.ones(num_features), weights)
    network = Network(features.mean(axis=0), features.std(axis=0) + 1e-3, weights)
    is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_FOLDS == 0
    _train_adam(network, features[~is_holdout], labels[~is_holdout], rng)
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        ),
    )
