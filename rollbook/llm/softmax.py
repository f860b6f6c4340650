"""Multinomial logistic regression with soft labels, for samples of bounded size."""

from __future__ import annotations

from collections import deque

import numpy as np

_LBFGS_HISTORY_SIZE = 20
_GRADIENT_TOLERANCE = 1e-5
_MAX_STEPS = 10_000


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_softmax(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit weights of shape (features, classes) that minimize cross-entropy plus `l2_penalty` / 2 * ||weights||^2.

    Each row of `targets` must sum to 1. Empty input gives all-zero weights. Uses L-BFGS and raises RuntimeError if
    it does not converge.
    """

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        probabilities = softmax(features @ weights)
        loss = l2_penalty / 2 * np.vdot(weights, weights) - np.vdot(
            targets, np.log(probabilities + 1e-300)
        )
        return loss, features.T @ (probabilities - targets) + l2_penalty * weights

    weights = np.zeros((features.shape[1], targets.shape[1]))
    loss, gradient = compute_loss_and_gradient(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        if np.abs(gradient).max() <= _GRADIENT_TOLERANCE * len(features):
            return weights
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := compute_loss_and_gradient(weights + step))[
            0
        ] > loss + 1e-4 * np.vdot(gradient, step):
            step /= 2
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    raise RuntimeError(f"the classifier did not converge in {_MAX_STEPS} steps")


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= np.vdot(step, gradient_delta) / np.vdot(gradient_delta, gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop()
            - np.vdot(gradient_delta, direction) / np.vdot(step, gradient_delta)
        ) * step
    return direction
