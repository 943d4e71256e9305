"""Reference implementation of the forecast model, using a slower, independent solver."""

import numpy as np
import pandas as pd


def fit(history: pd.DataFrame, trend_scale: float = 0.05):
    """Return a function that predicts tons for rows with ``date`` and ``rain``."""
    history = history.dropna(subset=["tons", "rain"]).sort_values("date")
    start = history.date.iloc[0]
    span_days = (history.date.iloc[-1] - history.date.iloc[0]).days
    n_candidates = int(len(history) * 0.8)
    changepoint_indices = (
        np.linspace(0, n_candidates - 1, min(25, n_candidates - 1) + 1)
        .round()
        .astype(int)[1:]
    )
    changepoints = (history.date.iloc[changepoint_indices] - start).dt.days / span_days
    seasonalities = [(7, 3)] * (span_days >= 14) + [(365.25, 10)] * (span_days >= 730)

    def build_design_matrix(df):
        days = (df.date - start).dt.days.to_numpy()
        columns = [np.ones(len(df)), days / span_days]
        columns += [
            np.clip(days / span_days - changepoint, 0, None)
            for changepoint in changepoints
        ]
        for period, order in seasonalities:
            angles = [2 * np.pi * n * days / period for n in range(1, order + 1)]
            columns += [
                basis_fn(angle) for angle in angles for basis_fn in (np.sin, np.cos)
            ]
        if history.rain.nunique() > 1:
            columns.append((df.rain - history.rain.mean()) / history.rain.std())
        return np.column_stack(columns)

    # Iteratively reweighted least squares: treat the Laplace prior as a Gaussian whose variance
    # is proportional to the coefficient's magnitude in the previous iteration.
    x = build_design_matrix(history)
    y = history.tons.to_numpy() / history.tons.max()
    gram = x.T @ x
    moment = x.T @ y
    changepoint_cols = slice(2, 2 + len(changepoints))
    beta, variance = np.ones(x.shape[1]), y.var()
    for _ in range(1500):
        precision = np.r_[0, 0, np.full(x.shape[1] - 2, 1 / 10**2)]
        precision[changepoint_cols] = 1 / (
            trend_scale * (np.abs(beta[changepoint_cols]) + 1e-9)
        )
        beta = np.linalg.solve(gram + variance * np.diag(precision), moment)
        variance = (y @ y - 2 * beta @ moment + beta @ gram @ beta) / len(y)
    return lambda df: build_design_matrix(df) @ beta * history.tons.max()
