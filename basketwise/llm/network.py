"""A two-layer neural network for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

BATCH_SIZE = 128
LEARNING_RATE = 0.003
WEIGHT_DECAY = 0.003
# Added to each feature's standard deviation so that standardization doesn't amplify near-constant features.
STD_FLOOR = 0.1
# Every fifth example of each class is held out for temperature calibration.
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class Network:
    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        activations = np.maximum(
            (features - self.centre) / self.scale @ self.hidden_weights
            + self.hidden_bias,
            0,
        )
        return activations @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden: int, steps: int, seed: int
) -> Network:
    """Train on 80% of the examples with Adam and log loss, then calibrate on the holdout set."""
    holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        holdout[
            np.flatnonzero(labels == label)[
                CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE
            ]
        ] = True
    network = _train(
        features[~holdout], labels[~holdout], hidden, steps, np.random.default_rng(seed)
    )
    return replace(
        network,
        temperature=fit_temperature(network.logits(features[holdout]), labels[holdout]),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if there are no examples.

    Targets use Laplace smoothing; otherwise a perfectly accurate network would be pushed to unbounded confidence.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).mean()
        for t in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])


def _train(
    features: np.ndarray,
    labels: np.ndarray,
    hidden: int,
    steps: int,
    rng: np.random.Generator,
) -> Network:
    mean = features.mean(axis=0, dtype=float)
    scale = features.std(axis=0).astype(float) + STD_FLOOR
    n_features = features.shape[1]
    w1 = rng.normal(0, n_features**-0.5, (n_features, hidden))
    w2 = rng.normal(0, hidden**-0.5, hidden)
    b1, b2 = np.zeros(hidden), np.zeros(1)
    parameters = [w1, b1, w2, b2]
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(labels), size=BATCH_SIZE)
        inputs = (features[batch_idx] - mean) / scale
        activations = np.maximum(inputs @ w1 + b1, 0)
        output_error = (
            _sigmoid(activations @ w2 + b2) - labels[batch_idx]
        ) / BATCH_SIZE
        hidden_error = np.outer(output_error, w2) * (activations > 0)
        gradients = [
            inputs.T @ hidden_error + WEIGHT_DECAY * w1,
            hidden_error.sum(axis=0),
            activations.T @ output_error + WEIGHT_DECAY * w2,
            output_error.sum(),
        ]
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)
    return Network(mean, scale, *parameters)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
