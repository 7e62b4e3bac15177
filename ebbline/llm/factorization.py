"""A second-order factorization machine over binary features (Rendle, ICDM 2010)."""

from dataclasses import dataclass

import numpy as np

from ebbline.llm.arrays import segment_sums, sigmoid

BATCH_ROWS = 256
WEIGHT_RATE, FACTOR_RATE = 1.0, 0.05
INITIAL_FACTOR_SCALE = 0.02


@dataclass(frozen=True)
class FactorizationMachine:
    """Model logits as ``bias + sum(weights[i]) + sum(factors[i] . factors[j] for i < j)``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict one probability per segment of distinct feature indices, in linear time."""
        unary_terms = self.weights - 0.5 * (self.factors**2).sum(axis=1)
        factor_sums = segment_sums(self.factors[features], offsets, np.float64)
        unary_sums = segment_sums(unary_terms[features], offsets, np.float64)
        return sigmoid(self.bias + unary_sums + 0.5 * (factor_sums**2).sum(axis=1))


def fit_factorization_machine(
    packed_rows: np.ndarray,
    labels: np.ndarray,
    feature_confidence: np.ndarray,
    n_factors: int,
    n_steps: int,
    l1_penalty: float = 0.002,
    l2_penalty: float = 15.0,
) -> FactorizationMachine:
    """Minimise the logistic loss with proximal AdaGrad on bit-packed feature rows.

    ``l1_penalty`` on the weights and ``l2_penalty`` on the factors are relative to the summed
    loss. They keep the many benign terms of a long text from adding up to a false positive.
    ``feature_confidence`` (at most 1) scales each weight's gradient step, so a lower value means
    slower growth and stronger effective regularization.
    """
    rng = np.random.default_rng(0)
    n_rows = len(labels)
    n_features = len(feature_confidence)
    bias = float(np.log((labels.sum() + 0.5) / (n_rows - labels.sum() + 0.5)))
    weights = np.zeros(n_features, np.float32)
    factors = INITIAL_FACTOR_SCALE * rng.standard_normal(
        (n_features, n_factors), np.float32
    )
    bias_accum = 1e-4
    weight_accum = weights + 1e-4
    factor_accum = np.full_like(factors, 1e-6)

    for _ in range(n_steps):
        indices = rng.choice(n_rows, min(n_rows, BATCH_ROWS), replace=False)
        batch = np.unpackbits(packed_rows[indices], axis=1, count=n_features).astype(
            np.float32
        )
        sums = batch @ np.column_stack(
            [weights - 0.5 * (factors**2).sum(axis=1), factors]
        )
        logits = bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2).sum(axis=1)
        errors = ((sigmoid(logits) - labels[indices]) / len(indices)).astype(np.float32)
        grads = batch.T @ np.column_stack([errors, errors[:, None] * sums[:, 1:]])
        bias_grad = float(errors.sum())
        weight_grads = grads[:, 0]
        factor_grads = grads[:, 1:] - weight_grads[:, None] * factors

        bias_accum += bias_grad**2
        bias -= WEIGHT_RATE * bias_grad / bias_accum**0.5
        weight_accum += weight_grads**2
        step_sizes = WEIGHT_RATE / np.sqrt(weight_accum)
        weights -= step_sizes * feature_confidence * weight_grads
        weights = np.sign(weights) * np.maximum(
            np.abs(weights) - step_sizes * l1_penalty / n_rows, 0
        )
        factor_accum += factor_grads**2
        step_sizes = FACTOR_RATE / np.sqrt(factor_accum)
        factors = (factors - step_sizes * factor_grads) / (
            1 + step_sizes * l2_penalty / n_rows
        )
        # Flush tiny values to zero, since subnormal floats slow down matrix multiplication.
        factors[np.abs(factors) < 1e-12] = 0
    return FactorizationMachine(bias, weights, factors)
