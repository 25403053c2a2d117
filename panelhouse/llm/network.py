"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_FOLDS = 4
_STEPS = 400
_BATCH = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.003


@dataclass(frozen=True)
class Network:
    """A classifier with standardised inputs, one ReLU hidden layer and temperature scaling."""

    center: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of label 1 for each row."""
        inputs = (features - self.center) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return sigmoid(self.logits(features) / self.temperature)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_calibrated(
    features: np.ndarray, labels: np.ndarray, n_hidden: int, seed: int
) -> Network:
    """Train a network on all rows and calibrate its temperature on out-of-fold logits."""
    network = fit_network(features, labels, n_hidden, seed)
    if len(labels) == 0:
        return network
    folds = np.arange(len(labels)) % _FOLDS
    out_of_fold_logits = np.zeros(len(labels))
    for holdout_mask in (folds == fold for fold in range(_FOLDS)):
        fold_network = fit_network(
            features[~holdout_mask], labels[~holdout_mask], n_hidden, seed
        )
        out_of_fold_logits[holdout_mask] = fold_network.logits(features[holdout_mask])
    return replace(network, temperature=fit_temperature(out_of_fold_logits, labels))


def fit_network(
    features: np.ndarray, labels: np.ndarray, n_hidden: int, seed: int
) -> Network:
    """Train a network with Adam on cross-entropy loss. With no rows, it always predicts 0.5."""
    n_rows, n_inputs = features.shape
    rng = np.random.default_rng(seed)
    hidden_weights = rng.normal(0, 0.5 / np.sqrt(n_inputs), (n_inputs, n_hidden))
    params = [hidden_weights, np.zeros(n_hidden), np.zeros(n_hidden), np.zeros(1)]
    if n_rows == 0:
        return Network(np.zeros(n_inputs), np.ones(n_inputs), *params)

    center = features.mean(axis=0, dtype=float)
    std = features.std(axis=0, dtype=float)
    scale = np.where(std > 1e-6, std, 1.0)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_idx = rng.integers(n_rows, size=_BATCH)
        gradients = _gradients(
            params, (features[batch_idx] - center) / scale, labels[batch_idx]
        )
        lr = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, m, v, gradient in zip(
            params, first_moments, second_moments, gradients
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-8)
    return Network(center, scale, *params)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises cross-entropy (Guo et al., 2017).

    Targets are smoothed as in Platt (1999); otherwise, perfectly separable data would drive the
    temperature to zero.
    """
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = labels * (positives + 1) / (positives + 2) + (1 - labels) / (
        negatives + 2
    )

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.mean(np.logaddexp(0, scaled) - targets * scaled)

    return float(min(np.geomspace(1 / 16, 16, 161), key=loss))


def _gradients(
    params: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list:
    hidden_weights, hidden_bias, output_weights, output_bias = params
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    errors = (sigmoid(hidden @ output_weights + output_bias) - labels) / len(labels)
    hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_errors + _WEIGHT_DECAY * hidden_weights,
        hidden_errors.sum(axis=0),
        errors @ hidden + _WEIGHT_DECAY * output_weights,
        errors.sum(keepdims=True),
    ]
