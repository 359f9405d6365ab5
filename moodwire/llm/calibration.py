"""Calibrate classifier probabilities with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

import numpy as np

TEMPERATURES = np.geomspace(1 / 8, 8, 121)
CALIBRATION_EVERY = 5


def calibration_mask(labels: np.ndarray) -> np.ndarray:
    """Return a mask that holds out every fifth example of each class for calibration."""
    is_holdout = np.zeros(len(labels), bool)
    for label in np.unique(labels):
        is_holdout[
            np.flatnonzero(labels == label)[CALIBRATION_EVERY - 1 :: CALIBRATION_EVERY]
        ] = True
    return is_holdout


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to log probabilities."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    return np.exp(log_softmax(logits))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy on the holdout set, or 1 if it is empty.

    Labels are smoothed with one uniform pseudo-example to avoid overconfidence on small samples.
    """
    n_examples, n_classes = logits.shape
    if not n_examples:
        return 1.0
    targets = (np.eye(n_classes)[labels] * n_examples + 1 / n_classes) / (
        n_examples + 1
    )
    losses = [-(targets * log_softmax(logits / t)).sum() for t in TEMPERATURES]
    return float(TEMPERATURES[np.argmin(losses)])
