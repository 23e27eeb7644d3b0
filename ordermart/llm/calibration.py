"""Calibrate raw scores into probabilities."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    l2_penalty: float = 0.1,
) -> np.ndarray:
    """Fit a weighted logistic regression by Newton's method; return the intercept, then the slopes.

    `l2_penalty` keeps the coefficients finite when the classes are separable or one is absent.
    """
    design_matrix = np.column_stack([np.ones(len(labels)), features])

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = design_matrix @ coefficients
        log_loss = weights @ (np.logaddexp(0, logits) - labels * logits)
        return log_loss + l2_penalty / 2 * coefficients @ coefficients

    beta = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        probs = sigmoid(design_matrix @ beta)
        gradient = design_matrix.T @ (weights * (probs - labels)) + l2_penalty * beta
        hessian = (design_matrix.T * (weights * probs * (1 - probs))) @ design_matrix
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(beta)), gradient)
        while compute_loss(beta - step) > compute_loss(beta):
            step /= 2
        beta = beta - step
        if np.abs(step).max() < 1e-8:
            break
    return beta
