"""L1-regularized logistic regression for a bounded, in-memory sample."""

import numpy as np

from hitloom.llm.boosting import sigmoid

_STEPS, _SWEEPS, _TOLERANCE = 25, 20, 1e-3


def lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit weights that minimize the total logistic loss plus an L1 term with per-feature ``penalties``.

    Each Newton step is solved by coordinate descent with soft thresholding, then halved until it lowers the objective.
    """

    def objective(weights: np.ndarray) -> float:
        margins = features @ weights
        return (np.logaddexp(0, margins) - labels * margins).sum() + penalties @ np.abs(
            weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_STEPS):
        probs = sigmoid(features @ weights)
        gradient = (probs - labels) @ features
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties))
        scaled = features[:, active] * np.sqrt(probs * (1 - probs) + 1e-6)[:, None]
        hessian = scaled.T @ scaled
        gradient = gradient[active]
        new_weights = weights.copy()
        for _ in range(_SWEEPS):
            for i, column in enumerate(active):
                rho = hessian[i, i] * new_weights[column] - gradient[i]
                updated_weight = (
                    np.sign(rho) * max(abs(rho) - penalties[column], 0) / hessian[i, i]
                )
                gradient += hessian[i] * (updated_weight - new_weights[column])
                new_weights[column] = updated_weight
        while np.abs(new_weights - weights).max() > _TOLERANCE and objective(
            new_weights
        ) > objective(weights):
            new_weights = (new_weights + weights) / 2
        weights, max_change = new_weights, np.abs(new_weights - weights).max()
        if max_change <= _TOLERANCE:
            break
    return weights
