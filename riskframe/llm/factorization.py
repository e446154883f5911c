"""A second-order factorization machine (Rendle, 2010) for sparse rows given as sets of feature indices.

    log-odds = bias + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j

Each pairwise interaction is weighted by the dot product of its latent factors, yet scoring is linear in row length.
"""

from dataclasses import dataclass

import numpy as np

from riskframe.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    row_sums,
)

# Length normalization: down-weight features in long rows, but mildly, so a short passage in a long text still counts.
_SHORT_ROW, _LENGTH_DISCOUNT = 50, 0.25
# Prior strength, in rows, for smoothing a feature's positive rate towards the base rate.
_ASSOCIATION_PRIOR = 40


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for stochastic gradient descent. With `n_factors` 0 the model is plain logistic regression.

    Training runs `n_steps` batches, or more if needed to sample each row `min_draws_per_row` times on average.
    """

    n_factors: int = 4
    n_steps: int = 1200
    min_draws_per_row: int = 5
    batch_rows: int = 32
    weight_step: float = 60.0
    factor_step: float = 2.0
    factor_decay: float = 0.002
    min_rows_per_feature: int = 2
    seed: int = 0


@dataclass
class FactorizationMachine:
    """A fitted model. `places` maps a feature index to its parameter row. Row 0, for untrained features, stays zero."""

    places: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        n_features: int,
        training=TrainingSettings(),
    ) -> "FactorizationMachine":
        """Minimise log loss on 0/1 `labels`. Without both classes, the model predicts the smoothed positive rate."""
        rng = np.random.default_rng(training.seed)
        active_features = np.flatnonzero(
            np.bincount(features) >= training.min_rows_per_feature
        )
        if len(np.unique(labels)) < 2:
            active_features = active_features[:0]
        feature_to_param = np.zeros(n_features, np.int32)
        feature_to_param[active_features] = np.arange(1, len(active_features) + 1)
        factors = rng.normal(
            0, 0.01, (len(active_features) + 1, training.n_factors)
        ).astype(np.float32)
        factors[0] = 0
        bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)))
        model = cls(
            feature_to_param,
            bias,
            np.zeros(len(active_features) + 1, np.float32),
            factors,
        )
        if len(active_features):
            model._descend(feature_to_param[features], offsets, labels, training, rng)
        return model

    def probabilities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self._forward(self.places[features], offsets)[0]

    def _forward(
        self, param_idx: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's probability, length-normalized feature value x, and sum of latent factors."""
        x = (1 + np.diff(offsets) / _SHORT_ROW) ** -_LENGTH_DISCOUNT
        factors = self.factors.take(param_idx, axis=0)
        factor_sums = row_sums(factors, offsets)
        interactions = (factor_sums**2 - row_sums(factors**2, offsets)).sum(axis=1) / 2
        log_odds = (
            self.bias
            + x * row_sums(self.weights[param_idx], offsets)
            + x * x * interactions
        )
        return (1 + np.tanh(log_odds / 2)) / 2, x, factor_sums

    def _descend(
        self,
        param_idx: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        training: TrainingSettings,
        rng,
    ) -> None:
        lengths = np.diff(offsets)
        weight_steps = (
            training.weight_step
            * _feature_associations(param_idx, np.repeat(labels == 1, lengths)) ** 2
        )
        n_steps = max(
            training.n_steps,
            training.min_draws_per_row * len(labels) // training.batch_rows,
        )
        for lr_scale in np.linspace(1, 0, n_steps, endpoint=False):
            rows = rng.integers(len(labels), size=training.batch_rows)
            batch_param_idx = param_idx[concat_ranges(offsets[rows], lengths[rows])]
            batch_offsets = lengths_to_offsets(lengths[rows])
            probabilities, x, factor_sums = self._forward(
                batch_param_idx, batch_offsets
            )
            errors = lr_scale * (probabilities - labels[rows]) / len(rows)
            row_idx = row_indices(batch_offsets)
            self.bias -= errors.sum()
            np.subtract.at(
                self.weights,
                batch_param_idx,
                (weight_steps[batch_param_idx] * (errors * x)[row_idx]).astype(
                    np.float32
                ),
            )

            # Interactions grow quadratically with row length. Normalize so that long rows do not dominate the factors.
            interaction_errors = (
                errors * x * x / (1 + lengths[rows] / _SHORT_ROW) ** 2
            )[row_idx]
            for factor, sums in zip(self.factors.T, factor_sums.T):
                values = factor[batch_param_idx]
                gradient = (
                    interaction_errors * (sums[row_idx] - values)
                    + lr_scale * training.factor_decay / len(rows) * values
                )
                np.subtract.at(
                    factor,
                    batch_param_idx,
                    (training.factor_step * gradient).astype(np.float32),
                )
            self.weights[0] = self.factors[0] = 0


def _feature_associations(
    param_idx: np.ndarray, in_positive_row: np.ndarray
) -> np.ndarray:
    """Return each feature's absolute log-odds shift, scaled to [0, 1]. As a step size it suppresses noise features."""
    n_total = np.bincount(param_idx)
    n_positive = np.bincount(param_idx[in_positive_row], minlength=len(n_total))
    base_rate = (n_positive.sum() + 1) / (n_total.sum() + 2)
    smoothed_rates = (n_positive + _ASSOCIATION_PRIOR * base_rate) / (
        n_total + _ASSOCIATION_PRIOR
    )
    log_odds_shifts = np.abs(
        np.log(smoothed_rates / (1 - smoothed_rates) * (1 - base_rate) / base_rate)
    )
    return log_odds_shifts / max(log_odds_shifts.max(), 3)
