"""Maximum a posteriori (MAP) estimation of the additive model for one daily time series.

This is the only forecasting step that runs in Python on the executors. The model follows Taylor
and Letham, "Forecasting at Scale" (2018): a piecewise linear trend, Fourier seasonalities and
linear regressors, with Laplace priors on the slope changes and normal priors elsewhere.
"""

import warnings
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np


class Seasonality(NamedTuple):
    name: str
    period_days: float
    order: int
    min_span_days: int


class OptimizationResult(NamedTuple):
    beta: np.ndarray
    converged: bool


SEASONALITIES = (
    Seasonality("weekly", 7.0, 3, 14),
    Seasonality("yearly", 365.25, 10, 730),
)

# Maximum number of trend changepoints, and the fraction of history they are evenly spaced over.
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8

# Prior scales, for time scaled to 0..1 and a target scaled to at most 1.
TREND_PRIOR_SCALE = 0.05
TERM_PRIOR_SCALE = 10.0

# Nominal coverage of the stored error bounds.
INTERVAL_COVERAGE = 0.8

# Without a floor, a perfect fit would drive the noise variance and the prior penalties to zero.
_MIN_VARIANCE = 1e-6
_MAX_STEPS = 1000

MODEL_SCHEMA = f"""
    trend_scale double, fitted_days bigint, first_day int, span_days int,
    level double, slope double, bends array<struct<day: int, slope: double>>,
    {", ".join(f"{season.name}_terms array<double>" for season in SEASONALITIES)},
    regressor_means array<double>, regressor_slopes array<double>,
    peak double, noise double, low_error double, high_error double, converged boolean"""


def fit_series(
    day: np.ndarray,
    target: np.ndarray,
    *regressors: np.ndarray,
    trend_scales: Sequence[float],
) -> Iterator[dict]:
    """Yield one ``MODEL_SCHEMA`` row per trend prior scale, in days and original target units."""
    n_rows = len(day)
    span_days = int(day[-1] - day[0])
    target_scale = float(np.abs(target).max()) or 1.0
    max_index = max(int(n_rows * CHANGEPOINT_RANGE) - 1, 0)
    changepoint_days = day[
        np.linspace(0, max_index, min(MAX_CHANGEPOINTS, max_index) + 1)
        .round()
        .astype(int)[1:]
    ]
    inputs = np.reshape(regressors, (len(regressors), n_rows)).T
    means = inputs.mean(axis=0)
    stds = np.where(np.ptp(inputs, axis=0) > 0, inputs.std(axis=0, ddof=1), np.inf)

    blocks = {
        "line": np.column_stack([np.ones(n_rows), (day - day[0]) / span_days]),
        "bends": np.maximum(day[:, None] - changepoint_days, 0) / span_days,
        "regressors": (inputs - means) / stds,
        **{
            s.name: _fourier_features(day, s)
            for s in SEASONALITIES
            if span_days >= s.min_span_days
        },
    }
    design = np.hstack(list(blocks.values()))
    block_labels = np.repeat(
        list(blocks), [block.shape[1] for block in blocks.values()]
    )
    precision = np.where(
        np.isin(block_labels, ["line", "bends"]), 0.0, TERM_PRIOR_SCALE**-2
    )

    for trend_scale in trend_scales:
        rate = np.where(block_labels == "bends", 1 / trend_scale, 0.0)
        scaled_beta, converged = maximize_posterior(
            design, target / target_scale, precision, rate
        )
        if not converged:
            warnings.warn(f"a fit of {n_rows} days ran out of steps", RuntimeWarning)
        beta = target_scale * scaled_beta
        intercept, slope_per_span = beta[block_labels == "line"]
        changepoints = zip(changepoint_days, beta[block_labels == "bends"] / span_days)
        # Residuals underestimate out-of-sample error; correct with Akaike's final prediction error.
        n_params = np.count_nonzero(beta)
        errors = (target - design @ beta) * np.sqrt(
            (n_rows + n_params) / max(n_rows - n_params, 1)
        )
        lower, upper = np.quantile(
            errors, [(1 - INTERVAL_COVERAGE) / 2, (1 + INTERVAL_COVERAGE) / 2]
        )
        yield {
            "trend_scale": trend_scale,
            "fitted_days": n_rows,
            "first_day": day[0],
            "span_days": span_days,
            "level": intercept,
            "slope": slope_per_span / span_days,
            "bends": [
                {"day": change_day, "slope": delta}
                for change_day, delta in changepoints
                if delta
            ],
            **{
                f"{s.name}_terms": beta[block_labels == s.name]
                for s in SEASONALITIES
                if s.name in blocks
            },
            "regressor_means": means,
            "regressor_slopes": beta[block_labels == "regressors"] / stds,
            "peak": target_scale,
            "noise": np.sqrt(np.mean(errors**2)),
            "low_error": min(lower, 0.0),
            "high_error": max(upper, 0.0),
            "converged": converged,
        }


def maximize_posterior(
    design: np.ndarray, target: np.ndarray, precision: np.ndarray, rate: np.ndarray
) -> OptimizationResult:
    """Maximize the posterior over the coefficients and the Gaussian noise variance.

    Each coefficient has a normal prior with the given ``precision`` or a Laplace prior with the
    given ``rate``. Coefficients and variance are optimized alternately. The posterior can be
    bimodal (a rigid trend with high noise, or a flexible trend with low noise), so the optimizer
    is run from both a high and a low initial variance.
    """
    n_rows, n_features = design.shape
    gram, xty = design.T @ design, design.T @ target

    def estimate_variance(beta: np.ndarray) -> float:
        return max(np.mean((target - design @ beta) ** 2), _MIN_VARIANCE)

    def optimize(variance: float, beta: np.ndarray) -> OptimizationResult:
        for _ in range(_MAX_STEPS):
            penalized_gram = gram + np.diag(variance * precision)
            beta, converged = _solve_lasso(penalized_gram, xty, variance * rate, beta)
            prev_variance = variance
            variance = estimate_variance(beta)
            if abs(variance - prev_variance) <= 1e-6 * variance:
                return OptimizationResult(beta, converged)
        return OptimizationResult(beta, False)

    def neg_log_posterior(result: OptimizationResult) -> float:
        beta = result.beta
        return (
            n_rows * np.log(estimate_variance(beta)) / 2
            + rate @ np.abs(beta)
            + precision @ beta**2 / 2
        )

    high_noise_fit = optimize(max(target.var(), _MIN_VARIANCE), np.zeros(n_features))
    ridge_beta = np.linalg.solve(gram + np.diag(_MIN_VARIANCE * precision), xty)
    return min(
        high_noise_fit,
        optimize(estimate_variance(ridge_beta), high_noise_fit.beta),
        key=neg_log_posterior,
    )


def _solve_lasso(
    gram: np.ndarray, xty: np.ndarray, penalty: np.ndarray, beta: np.ndarray
) -> OptimizationResult:
    """Minimize b'Gb / 2 - xty'b + penalty'|b| with Osborne's active-set method, starting at ``beta``.

    Adjacent changepoint features are nearly collinear, which would stall coordinate descent.
    """
    sign = np.sign(beta) * (penalty > 0)
    for _ in range(_MAX_STEPS):
        active = (penalty == 0) | (sign != 0)
        candidate = np.zeros_like(beta)
        candidate[active] = np.linalg.solve(
            gram[active][:, active], (xty - penalty * sign)[active]
        )
        sign_flips = np.flatnonzero(sign * candidate < 0)
        if sign_flips.size:
            step_sizes = beta[sign_flips] / (beta[sign_flips] - candidate[sign_flips])
            beta = beta + step_sizes.min() * (candidate - beta)
            drop_index = sign_flips[step_sizes.argmin()]
            beta[drop_index] = sign[drop_index] = 0
            continue
        beta = candidate
        neg_gradient = np.where(active, 0, xty - gram @ beta)
        kkt_violation = np.abs(neg_gradient) - penalty * (1 + 1e-6)
        if kkt_violation.max() <= 0:
            return OptimizationResult(beta, True)
        sign[kkt_violation.argmax()] = np.sign(neg_gradient[kkt_violation.argmax()])
    return OptimizationResult(beta, False)


def _fourier_features(day: np.ndarray, seasonality: Seasonality) -> np.ndarray:
    angles = np.outer(
        day, np.arange(1, seasonality.order + 1) * 2 * np.pi / seasonality.period_days
    )
    return np.hstack([np.sin(angles), np.cos(angles)])
