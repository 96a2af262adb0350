"""Per-instrument GARCH(1,1) with variance targeting: the long-run variance is fixed at the observed one.

The variance ``h`` is initialized to the mean squared return ``v``, and each return ``r`` updates it to
``v * (1 - alpha - beta) + alpha * r * r + beta * h``.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, ln, size

from candlemill.operators.histories import build_histories, reduce_histories
from candlemill.operators.series import previous_value, build_usable_candles

MAX_PERSISTENCE = 0.99

_GRID_STEPS = 20
_REFINEMENT_STEPS = (0.02, 0.02, 0.01, 0.01, 0.005, 0.002, 0.001)


def fit_garch(bars: DataFrame, min_days: int = 40) -> DataFrame:
    """Estimate each instrument's maximum-likelihood ``alpha`` and ``beta``, and next-day volatility in percent."""
    log_return = 100 * ln(col("close_price") / previous_value("close_price"))
    daily_df = (
        build_usable_candles(bars)
        .withColumn("returns", log_return)
        .filter(col("returns").isNotNull())
    )
    histories_df = (
        build_histories(daily_df, "returns")
        .select("isin", size("returns").cast("bigint").alias("return_days"), "returns")
        .filter(
            (col("return_days") >= min_days)
            & exists("returns", lambda value: value != 0)
        )
    )
    return reduce_histories(
        histories_df,
        _fit_parameters,
        ["returns"],
        ["alpha", "beta", "log_likelihood", "next_volatility_pct"],
    )


def _fit_parameters(returns: np.ndarray) -> list[np.ndarray]:
    """Run a coarse grid search, since the likelihood is often multimodal, then refine by hill climbing."""
    squared_returns = returns**2
    grid = (
        np.array([(a, b) for a in range(_GRID_STEPS) for b in range(_GRID_STEPS - a)])
        / _GRID_STEPS
    )
    alpha, beta, log_likelihood, variance = _select_best_candidate(
        squared_returns, grid[None, :, 0], grid[None, :, 1]
    )
    offsets = np.array([(a, b) for a in (0, -1, 1) for b in (0, -1, 1)])
    for step in _REFINEMENT_STEPS:
        alphas = alpha[:, None] + step * offsets[:, 0]
        betas = beta[:, None] + step * offsets[:, 1]
        is_feasible = (alphas >= 0) & (betas >= 0) & (alphas + betas <= MAX_PERSISTENCE)
        alphas = np.where(is_feasible, alphas, alpha[:, None])
        betas = np.where(is_feasible, betas, beta[:, None])
        alpha, beta, log_likelihood, variance = _select_best_candidate(
            squared_returns, alphas, betas
        )
    return [alpha, beta, log_likelihood, np.sqrt(variance)]


def _select_best_candidate(
    squared_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> list[np.ndarray]:
    """Return each instrument's best alpha and beta, with their log-likelihood and final variance."""
    long_run_variance = np.nanmean(squared_returns, axis=1, keepdims=True)
    omega = long_run_variance * (1 - alphas - betas)
    variance = np.broadcast_to(long_run_variance, omega.shape)
    log_likelihood = np.zeros(omega.shape)
    for squared_return in squared_returns.T[:, :, None]:
        has_return = ~np.isnan(squared_return)
        log_likelihood -= np.where(
            has_return, 0.5 * (np.log(variance) + squared_return / variance), 0
        )
        variance = np.where(
            has_return, omega + alphas * squared_return + betas * variance, variance
        )
    best_index = np.arange(len(squared_returns)), log_likelihood.argmax(axis=1)
    return [
        np.broadcast_to(values, omega.shape)[best_index]
        for values in (alphas, betas, log_likelihood, variance)
    ]
