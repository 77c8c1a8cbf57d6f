"""A two-layer binary classifier with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_STEPS, _BATCH_ROWS = 600, 1024
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 1e-4
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.25, 4, 81)


class Network(NamedTuple):
    """A feed-forward network with centred inputs, one ReLU hidden layer and a single output."""

    centre: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def hidden(self, features: np.ndarray) -> np.ndarray:
        """Return the hidden layer activations."""
        return np.maximum(
            (features - self.centre) @ self.hidden_weights + self.hidden_bias, 0
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of label 1."""
        return self.hidden(features) @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return _sigmoid(self.logits(features) / self.temperature)


def train_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int = 32
) -> Network:
    """Fit the weights on a stratified 80% split and the temperature on the held-out rows.

    If either class is missing, training is skipped and the network predicts the smoothed prior.
    """
    rng, (n_rows, n_features) = np.random.default_rng(0), features.shape
    n_positive = int(labels.sum())
    network = Network(
        centre=features.sum(axis=0) / max(n_rows, 1),
        hidden_weights=rng.normal(size=(n_features, hidden_units))
        / np.sqrt(n_features),
        hidden_bias=np.zeros(hidden_units),
        output_weights=np.zeros(hidden_units),
        output_bias=np.log([(n_positive + 1) / (n_rows - n_positive + 1)]),
    )
    if n_positive in (0, n_rows):
        return network
    is_holdout = np.zeros(n_rows, bool)
    for label in (0, 1):
        is_holdout |= (labels == label) & (
            np.cumsum(labels == label) % _CALIBRATION_STRIDE == 0
        )
    _optimize_with_adam(network, features[~is_holdout], labels[~is_holdout], rng)
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return network._replace(temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises cross-entropy, or return 1 for empty input.

    Labels are smoothed as in Platt (1999) to avoid overconfidence on a small, error-free sample.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _optimize_with_adam(
    network: Network, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Minimise cross-entropy with Adam, updating the network's parameters in place."""
    params = network[1:5]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.choice(
            len(labels), min(len(labels), _BATCH_ROWS), replace=False
        )
        gradients = _compute_gradients(
            network, features[batch_indices], labels[batch_indices]
        )
        step_size = _LEARNING_RATE * (1 - step / (_STEPS + 1)) / (1 - 0.9**step)
        for param, gradient, m, v in zip(
            params, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def _compute_gradients(
    network: Network, features: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden = network.hidden(features)
    predicted = _sigmoid(hidden @ network.output_weights + network.output_bias)
    errors = (predicted - labels) / len(labels)
    hidden_errors = np.outer(errors, network.output_weights) * (hidden > 0)
    return [
        (features - network.centre).T @ hidden_errors
        + _WEIGHT_DECAY * network.hidden_weights,
        hidden_errors.sum(axis=0),
        hidden.T @ errors + _WEIGHT_DECAY * network.output_weights,
        errors.sum(keepdims=True),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
