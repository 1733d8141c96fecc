"""Support vector machine training on naive Bayes features (Wang and Manning, 2012).

The training set is a bounded sample in which each example is a row of distinct feature indices.
"""

from itertools import pairwise

import numpy as np

from reelwise.llm.arrays import Ragged

# Minimum document frequency. Rarer features carry too little signal and are not scored.
MIN_DOCUMENTS = 3
CALIBRATION_FOLDS = 4

_MAX_EPOCHS = 200
_TOLERANCE = 0.02


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute each feature's log-count ratio of class 1 to class 0 from its document counts."""
    is_frequent = counts.sum(axis=0) >= MIN_DOCUMENTS
    probs = counts[:, is_frequent] + 1.0
    probs /= probs.sum(axis=1, keepdims=True)
    ratios = np.zeros(counts.shape[1], np.float32)
    ratios[is_frequent] = np.log(probs[1] / probs[0])
    return ratios


def margins(features: Ragged, ratios: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the dot product of ``weights`` with each row's L2-normalized log-count ratios."""
    scaled = ratios[features.values]
    norms = np.sqrt(features.sums(scaled * scaled))
    return features.sums(scaled * weights[features.values]) / np.where(
        norms > 0, norms, 1
    )


def fit_linear_svm(
    features: Ragged, labels: np.ndarray, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit weights and bias with hinge loss using dual coordinate descent (Hsieh et al., 2008).

    Each step solves for one example's dual variable, clipped to between 0 and ``cost``. Examples
    with a zero dual leave the active set until it converges, and then all are checked again.
    """
    rows = [features.values[start:stop] for start, stop in pairwise(features.bounds)]
    scaled = [ratios[row] / (np.linalg.norm(ratios[row]) or 1) for row in rows]
    signs = (2.0 * labels - 1).tolist()
    weights = np.zeros(len(ratios), np.float32)
    bias = 0.0
    duals = np.zeros(len(rows))
    all_indices = active = np.arange(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(active).tolist():
            row, values, sign = rows[i], scaled[i], signs[i]
            gradient = sign * (float(weights[row] @ values) + bias) - 1
            dual = min(
                max(duals[i] - gradient / (float(values @ values) + 1), 0.0), cost
            )
            if step := float(dual - duals[i]):
                weights[row] += step * sign * values
                bias += step * sign
                duals[i] = dual
                max_step = max(max_step, abs(step))
        if max_step <= _TOLERANCE and len(active) == len(all_indices):
            break
        active = all_indices if max_step <= _TOLERANCE else np.flatnonzero(duals)
    return weights, bias


def cross_validated_margins(
    features: Ragged, labels: np.ndarray, counts: np.ndarray, cost: float
) -> np.ndarray:
    """Compute each example's out-of-fold margin, using ratios and weights fitted without it."""
    folds = np.argsort(np.argsort(labels, kind="stable")) % CALIBRATION_FOLDS
    result = np.zeros(len(labels))
    for fold in range(CALIBRATION_FOLDS):
        test, train = np.flatnonzero(folds == fold), np.flatnonzero(folds != fold)
        held_out = [
            features.take(test[labels[test] == label]).values for label in (0, 1)
        ]
        ratios = log_count_ratios(
            counts - [np.bincount(f, minlength=counts.shape[1]) for f in held_out]
        )
        weights, bias = fit_linear_svm(
            features.take(train), labels[train], ratios, cost
        )
        result[test] = margins(features.take(test), ratios, weights) + bias
    return result


def fit_sigmoid(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate margins to probabilities (Platt, 1999).

    Weak L2 regularization towards slope 1 and intercept 0 stabilizes the fit on small samples.
    """
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    inputs = np.stack([scores, np.ones(len(scores))], axis=1)
    prior, reg_param = np.array([1.0, 0.0]), 0.05
    # Using an upper bound on the Hessian guarantees that every step decreases the loss.
    inverse_hessian = np.linalg.inv(inputs.T @ inputs / 4 + reg_param * np.eye(2))
    params = prior.copy()
    for _ in range(2000):
        gradient = inputs.T @ (sigmoid(inputs @ params) - targets) + reg_param * (
            params - prior
        )
        params -= inverse_hessian @ gradient
    return float(params[0]), float(params[1])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
