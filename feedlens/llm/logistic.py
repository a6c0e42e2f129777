"""Logistic regression on sparse word features and a few dense features."""

from dataclasses import dataclass, replace

import numpy as np

# Feature selection: a word must be this many times more frequent in positive rows than in negative
# rows, and its log ratio must be this many standard errors above zero.
_MIN_RATIO = 3.0
_SIGNIFICANCE_THRESHOLD = 2.5

_L2_PENALTY = 0.1
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix of shape (`row_count`, `width`) in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    row_count: int
    width: int

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        products = vector[self.columns] * self.values
        return np.bincount(self.rows, products, self.row_count).astype(float)

    @property
    def transposed(self) -> "SparseRows":
        return SparseRows(
            self.columns, self.rows, self.values, self.width, self.row_count
        )


@dataclass(frozen=True)
class LinearModel:
    """A linear model over the selected `words`, multiplied by `scales`, and the dense features.

    `weights` holds the word weights, then the dense feature weights, then the bias.
    """

    words: np.ndarray
    scales: np.ndarray
    weights: np.ndarray

    @property
    def dense_weights(self) -> np.ndarray:
        return self.weights[len(self.words) : -1]

    def probabilities(self, words: SparseRows, dense: np.ndarray) -> np.ndarray:
        return sigmoid(self.inputs(words, dense) @ self.weights)

    def inputs(self, words: SparseRows, dense: np.ndarray) -> SparseRows:
        selected = np.flatnonzero(np.isin(words.columns, self.words, kind="table"))
        feature_indices = np.searchsorted(self.words, words.columns[selected])
        dense = np.column_stack([dense, np.ones(len(dense))])
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        return SparseRows(
            np.append(words.rows[selected], rows),
            np.append(feature_indices, columns + len(self.words)),
            np.append(words.values[selected] * self.scales[feature_indices], dense),
            len(dense),
            len(self.words) + dense.shape[1],
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(
    words: SparseRows, dense: np.ndarray, positive: np.ndarray, negative: np.ndarray
) -> LinearModel:
    """Fit a model on the rows labelled `positive` or `negative`, ignoring unlabelled rows.

    Word features are scaled by their log-count ratio (Wang and Manning, 2012), so that a rare but
    discriminative word can become decisive from only a few examples.
    """
    positive_counts, negative_counts = (
        np.bincount(words.columns[class_mask[words.rows]], minlength=words.width)
        for class_mask in (positive, negative)
    )
    candidates = np.flatnonzero(positive_counts > 1)
    smoothed_pos = positive_counts[candidates] + 0.5
    smoothed_neg = negative_counts[candidates] + 0.5
    log_ratios = np.log(
        smoothed_pos / smoothed_neg * (negative.sum() + 1) / (positive.sum() + 1)
    )
    thresholds = np.maximum(
        np.log(_MIN_RATIO),
        _SIGNIFICANCE_THRESHOLD * np.sqrt(1 / smoothed_pos + 1 / smoothed_neg),
    )
    model = LinearModel(
        candidates[log_ratios >= thresholds],
        log_ratios[log_ratios >= thresholds],
        np.empty(0),
    )
    weights = _minimise_log_loss(
        model.inputs(words, dense), positive, positive | negative
    )
    return replace(model, weights=weights)


def _minimise_log_loss(
    features: SparseRows, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Minimise the L2-regularised log loss over the rows in `train_mask` using Newton's method."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        losses = np.logaddexp(0, logits) - labels * logits
        return train_mask @ losses + _L2_PENALTY * weights @ weights / 2

    weights = np.zeros(features.width)
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = (
            features.transposed @ (train_mask * (probs - labels))
            + _L2_PENALTY * weights
        )
        step = _newton_step(features, train_mask * probs * (1 - probs), gradient)
        if gradient @ step < 1e-4:
            return weights
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    raise ArithmeticError(
        f"Logistic regression has not converged in {_MAX_ITERATIONS} steps."
    )


def _newton_step(
    features: SparseRows, curvatures: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Approximately solve `Hessian @ step = gradient` with the conjugate gradient method."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    while (residual_norm_sq := residual @ residual) > 0.01 * (gradient @ gradient):
        hessian_product = (
            features.transposed @ (curvatures * (features @ direction))
            + _L2_PENALTY * direction
        )
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return step
