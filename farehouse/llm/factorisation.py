"""A second-order factorisation machine for sparse rows, with a logistic link."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows of (feature, value) entries, stored contiguously. Every row has at least one entry."""

    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[tuple[np.ndarray, np.ndarray]]) -> "SparseRows":
        features, values = zip(*rows, strict=True)
        return cls(
            np.concatenate(features),
            np.concatenate(values),
            np.array([len(row) for row in features]),
        )

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum per-entry scalars or vectors by row."""
        return np.add.reduceat(entries, np.cumsum(self.lengths) - self.lengths)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training with AdaGrad on the log loss."""

    rank: int = 8
    steps: int = 400
    batch_rows: int = 64
    learning_rate: float = 0.1
    factor_learning_rate: float = 0.01
    penalty: float = 0.002
    seed: int = 0


class FactorisationMachine:
    """A model with a weight and a latent vector per feature. Pairwise interactions are dot products of the vectors."""

    def __init__(self, num_features: int, rank: int):
        self.weights = np.zeros(num_features, np.float32)
        self.factors = np.zeros((num_features, rank), np.float32)

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return each row's log odds in linear time, computing pairwise terms as (sum(vx)^2 - sum((vx)^2)) / 2."""
        return self._forward(rows)[0]

    def chances(self, rows: SparseRows) -> np.ndarray:
        return _logistic(self.margins(rows).astype(float))

    def fit(
        self,
        rows: Sequence[tuple[np.ndarray, np.ndarray]],
        labels: np.ndarray,
        config: TrainingConfig,
    ) -> None:
        """Fit the model to 0/1 labels. Training is deterministic given the same rows in the same order."""
        rng = np.random.default_rng(config.seed)
        self.factors[:] = rng.normal(0, 0.01, self.factors.shape)
        parameters = (self.weights, self.factors)
        rates = (config.learning_rate, config.factor_learning_rate)
        accumulators = [np.full_like(parameter, 1e-3) for parameter in parameters]
        batches = np.resize(
            rng.permutation(len(rows)),
            (config.steps, min(config.batch_rows, len(rows))),
        )
        for batch in batches:
            active_features, gradients = self._gradients(
                SparseRows.of([rows[index] for index in batch]), labels[batch]
            )
            for parameter, gradient, accumulator, rate in zip(
                parameters, gradients, accumulators, rates, strict=True
            ):
                gradient += config.penalty * parameter[active_features]
                accumulator[active_features] += gradient**2
                parameter[active_features] -= (
                    rate * gradient / np.sqrt(accumulator[active_features])
                )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled = self.factors[rows.features] * rows.values[:, None]
        pooled = rows.sums(scaled)
        entry_terms = self.weights[rows.features] * rows.values - 0.5 * np.einsum(
            "ij,ij->i", scaled, scaled
        )
        return rows.sums(entry_terms) + 0.5 * (pooled**2).sum(axis=1), scaled, pooled

    def _gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Return the batch's active features and the gradients of the mean loss for their weights and factors."""
        margins, scaled, pooled = self._forward(rows)
        entry_weight_grads = (
            np.repeat((_logistic(margins) - labels) / len(labels), rows.lengths)
            * rows.values
        )
        entry_factor_grads = entry_weight_grads[:, None] * (
            np.repeat(pooled, rows.lengths, axis=0) - scaled
        )
        active_features, inverse_indices = np.unique(rows.features, return_inverse=True)
        factor_grads = np.column_stack(
            [np.bincount(inverse_indices, column) for column in entry_factor_grads.T]
        )
        return active_features, (
            np.bincount(inverse_indices, entry_weight_grads),
            factor_grads,
        )


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
