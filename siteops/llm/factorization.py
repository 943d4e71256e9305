"""A factorization machine (Rendle, 2010) for sparse binary features."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from siteops.llm.adagrad import AdaGrad

_FACTOR_INIT_SCALE = 0.01
# Zero is a saddle point for the factors. Gradient noise lets them escape it when a later batch
# provides evidence of an interaction.
_JITTER = 1e-4


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log odds as the sum of a bias, feature weights and pairwise factor dot products."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray  # shape: (n_factors, n_features)

    @classmethod
    def fit(
        cls,
        batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
        prior: float,
        lasso: np.ndarray,
        ridge: np.ndarray,
        factor_rates: np.ndarray,
        n_factors: int,
    ) -> "FactorizationMachine":
        """Minimise the total log loss, taking one step per batch of offsets, features and labels.

        Each occurrence of a feature adds its ``lasso`` penalty on the weight and its ``ridge``
        penalty on the factors, so the cost of a step depends on the batch, not on the total number
        of features. A feature with a learning rate of zero keeps all-zero factors.
        """
        rng = np.random.default_rng(0)
        init_factors = _FACTOR_INIT_SCALE * rng.standard_normal(
            (n_factors, len(lasso)), np.float32
        )
        init_factors *= factor_rates > 0
        model = cls(
            np.log([prior / (1 - prior)]),
            np.zeros(len(lasso), np.float32),
            init_factors,
        )
        bias_opt, weight_opt = (
            AdaGrad(params, 1.0, damping=1) for params in (model.bias, model.weights)
        )
        factor_opts = [AdaGrad(row, factor_rates, damping=1) for row in model.factors]
        jitter = _JITTER * rng.standard_normal(len(lasso) + n_factors, np.float32)
        for offsets, features, labels in batches:
            batch = _Batch(offsets, features, len(lasso))
            predictions, batch_factors, factor_sums = model._forward(batch)
            errors = predictions - labels
            weight_gradient = batch.by_feature(errors)
            ridge_penalties = batch.total(ridge)
            for i, factor_opt in enumerate(factor_opts):
                gradient = (
                    batch.by_feature(errors * factor_sums[i])
                    - weight_gradient * batch_factors[i]
                )
                gradient += jitter[i : i + len(gradient)]
                factor_opt.descend(gradient, ridge=ridge_penalties, at=batch.features)
            weight_opt.descend(
                weight_gradient, lasso=batch.total(lasso), at=batch.features
            )
            bias_opt.descend(errors.sum(keepdims=True))
        return model

    def predict(self, offsets: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row. Features must be unique within a row."""
        return self._forward(_Batch(offsets, features, len(self.weights)))[0]

    def _forward(self, batch: "_Batch"):
        # The sum of pairwise interactions equals (square of the sum - sum of the squares) / 2.
        batch_factors = self.factors.take(batch.features, axis=1)
        factor_sums = [batch.by_row(row) for row in batch_factors]
        unary_terms = batch.by_row(
            self.weights[batch.features] - (batch_factors**2).sum(axis=0) / 2
        )
        log_odds = self.bias + unary_terms + sum(row**2 for row in factor_sums) / 2
        return np.exp(-np.logaddexp(0, -log_odds)), batch_factors, factor_sums


class _Batch:
    """A mini-batch as a sparse matrix, with one column for each of the ``features`` present."""

    def __init__(self, offsets: np.ndarray, features: np.ndarray, n_features: int):
        is_present = np.zeros(n_features, bool)
        feature_to_column = np.empty(n_features, np.int32)
        features = features.astype(np.intp)
        is_present[features] = True
        self.features = np.flatnonzero(is_present)
        feature_to_column[self.features] = np.arange(len(self.features))
        self._columns = feature_to_column.take(features).astype(np.intp)
        self._counts = np.bincount(self._columns).astype(np.float32)
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)

    def total(self, per_occurrence: np.ndarray) -> np.ndarray:
        return per_occurrence.take(self.features) * self._counts

    def by_row(self, feature_values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self._starts))
        is_nonempty = self._lengths > 0
        entries = feature_values.take(self._columns, mode="wrap")
        sums[is_nonempty] = np.add.reduceat(entries, self._starts[is_nonempty])
        return sums

    def by_feature(self, row_values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.features), np.float32)
        np.add.at(
            sums, self._columns, np.repeat(row_values.astype(np.float32), self._lengths)
        )
        return sums
