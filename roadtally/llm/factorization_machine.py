"""A second-order factorization machine for binary features (Rendle, 2010)."""

from dataclasses import dataclass
from typing import Self

import numpy as np

FACTORS = 4
STEPS = 600
BATCH_ROWS = 4096
LEARNING_RATE = 1.0
FACTOR_LEARNING_RATE = 0.2

# Lasso penalties, relative to the log loss summed over all rows. They set most weights and factor vectors to
# exactly zero, so that the many irrelevant features of a long row cannot inflate its score.
WEIGHT_PENALTY = 1.0
FACTOR_PENALTY = 5.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum each row of ``values`` by group, returning ``n_groups`` sums per row."""
    return np.array(
        [np.bincount(groups, row, n_groups) for row in values], float
    ).reshape(len(values), n_groups)


@dataclass
class FactorizationMachine:
    """Models the logit as the sum of a bias, the active features' weights and their pairwise factor dot products.

    Input is in sparse coordinate format: parallel arrays of row and feature indices, with no duplicate entries.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def _forward(
        self, rows: np.ndarray, features: np.ndarray, n_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return logits and factor sums. Pairwise terms take linear time, as (squared sum - sum of squares) / 2."""
        factor_sums = _sum_by_group(rows, self.factors[:, features], n_rows)
        feature_terms = self.weights - 0.5 * (self.factors**2).sum(axis=0)
        return (
            self.bias
            + np.bincount(rows, feature_terms[features], n_rows)
            + 0.5 * (factor_sums**2).sum(axis=0),
            factor_sums,
        )

    def probabilities(
        self, rows: np.ndarray, features: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Predict the probability of label 1 for each of ``n_rows`` rows."""
        return sigmoid(self._forward(rows, features, n_rows)[0])

    @classmethod
    def fit(
        cls,
        packed_features: np.ndarray,
        labels: np.ndarray,
        n_features: int,
        n_factors: int = FACTORS,
    ) -> Self:
        """Fit a model to bit-packed feature rows using mini-batch proximal AdaGrad. Training is deterministic.

        With no training rows, the model predicts a probability of 0.1 for every input.
        """
        rng = np.random.default_rng(0)
        n_rows = len(labels)
        base_rate = (labels.sum() + 0.1) / (n_rows + 1)
        factors = rng.normal(0, 0.05, (n_factors, n_features))
        model = cls(np.log(base_rate / (1 - base_rate)), np.zeros(n_features), factors)
        bias_accumulator, (weight_accumulator, factor_accumulator) = 1.0, np.ones(
            (2, n_features)
        )
        batch_indices = np.array_split(
            rng.permutation(n_rows), n_rows // BATCH_ROWS + 1
        )
        batches = [
            (batch, *_unpack_indices(packed_features[batch])) for batch in batch_indices
        ]
        for step in range(STEPS if n_rows and n_features else 0):
            batch, rows, features = batches[step % len(batches)]
            logits, factor_sums = model._forward(rows, features, len(batch))
            errors = (sigmoid(logits) - labels[batch]) * n_rows / len(batch)
            weight_grad = np.bincount(features, errors[rows], n_features)
            factor_grad = (
                _sum_by_group(features, (errors * factor_sums)[:, rows], n_features)
                - model.factors * weight_grad
            )

            bias_accumulator += errors.sum() ** 2
            model.bias -= LEARNING_RATE * errors.sum() / np.sqrt(bias_accumulator)
            weight_accumulator += weight_grad**2
            step_size = LEARNING_RATE / np.sqrt(weight_accumulator)
            model.weights = _group_soft_threshold(
                model.weights[None] - step_size * weight_grad,
                step_size * WEIGHT_PENALTY,
            )[0]
            factor_accumulator += (factor_grad**2).sum(axis=0)
            step_size = FACTOR_LEARNING_RATE / np.sqrt(factor_accumulator)
            # Factors at zero have no gradient, so apply their penalty only after a warm-up period.
            penalty = FACTOR_PENALTY if step >= STEPS // 10 else 0.0
            model.factors = _group_soft_threshold(
                model.factors - step_size * factor_grad, step_size * penalty
            )
        return model


def _unpack_indices(packed_features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and feature indices of the set bits."""
    rows, columns = np.nonzero(packed_features)
    byte_indices, bit_indices = np.nonzero(
        np.unpackbits(packed_features[rows, columns][:, None], axis=1)
    )
    return rows[byte_indices].astype(np.int16), (
        8 * columns[byte_indices] + bit_indices
    ).astype(np.int32)


def _group_soft_threshold(vectors: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Shrink the L2 norm of each column by its threshold, clamping at zero."""
    norms = np.sqrt((vectors**2).sum(axis=0))
    return vectors * np.maximum(1 - thresholds / np.maximum(norms, 1e-12), 0)
