"""Low-dimensional logistic regression for calibrating raw scores into probabilities."""

import numpy as np

NEWTON_STEPS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    reg_param: float,
) -> np.ndarray:
    """Fit logistic regression weights with Newton's method, using ``counts`` as sample weights.

    An L2 penalty of strength ``reg_param`` shrinks the weights towards ``prior``. With no rows,
    the result equals ``prior``.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = counts @ (np.logaddexp(0, logits) - labels * logits)
        return log_loss + reg_param / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(float)
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + reg_param * (
            weights - prior
        )
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + reg_param * np.eye(len(prior)), gradient)
        if np.abs(step).max() < 1e-6:
            break
        weights = min(
            (weights - step / 2**halvings for halvings in range(12)), key=loss
        )
    return weights
