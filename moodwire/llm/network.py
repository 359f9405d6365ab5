"""A two-layer MLP classifier in NumPy, for training sets that fit in a single process."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from moodwire.llm.calibration import softmax

# Adam's default decay rates for the first and second gradient moments (Kingma and Ba, 2015).
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999


@dataclass(frozen=True)
class MlpClassifier:
    """An MLP with centred inputs, one ReLU hidden layer and one logit per class."""

    centre: np.ndarray
    scale: float
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the class logits for each row of features."""
        return self.activations(features)[-1]

    def activations(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the normalised inputs, hidden activations and logits."""
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias


def train_network(
    features: np.ndarray,
    labels: np.ndarray,
    n_classes: int,
    scale: float = 1.0,
    n_hidden: int = 32,
    n_steps: int = 1_000,
    batch_size: int = 128,
    learning_rate: float = 0.005,
    weight_decay: float = 0.001,
) -> MlpClassifier:
    """Train deterministically with Adam on cross-entropy. Empty input gives uniform predictions.

    ``scale`` is the size of a meaningful difference in any feature. Standardising each feature
    separately would amplify those that contain only noise.
    """
    rng = np.random.default_rng(0)
    n_features = features.shape[1]
    parameters = [
        rng.normal(0, n_features**-0.5, (n_features, n_hidden)),
        np.zeros(n_hidden),
        np.zeros((n_hidden, n_classes)),
        np.zeros(n_classes),
    ]
    if not len(labels):
        return MlpClassifier(np.zeros(n_features), scale, *parameters)
    network = MlpClassifier(features.mean(axis=0), scale, *parameters)
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]

    for step in range(1, n_steps + 1):
        batch_indices = rng.integers(len(labels), size=batch_size)
        inputs, hidden, logits = network.activations(features[batch_indices])
        logit_grads = (
            softmax(logits) - np.eye(n_classes)[labels[batch_indices]]
        ) / batch_size
        hidden_grads = logit_grads @ network.output_weights.T * (hidden > 0)
        gradients = (
            inputs.T @ hidden_grads + weight_decay * network.hidden_weights,
            hidden_grads.sum(axis=0),
            hidden.T @ logit_grads + weight_decay * network.output_weights,
            logit_grads.sum(axis=0),
        )
        step_size = (
            learning_rate
            * (1 - step / n_steps)
            * np.sqrt(1 - SQUARE_DECAY**step)
            / (1 - MEAN_DECAY**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
