"""Compute an anomaly score for each instrument-day, relative to that instrument's history."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, ln, log1p, struct, when

from candlemill.model import DAY_KEY
from candlemill.operators.histories import with_daily_results
from candlemill.operators.series import previous_value, build_usable_candles

# Minimum spread for each log-scaled feature. Without this floor, an instrument that nearly always
# trades once a day at a single price would get an extreme score on any other kind of day.
_MIN_SPREADS = {"return": 0.002, "range": 0.25, "volume": 0.25, "trades": 0.25}

# Added to the relative range to avoid log(0), since many days have a single price.
_MIN_RANGE = 0.005

# Four independent normal features exceed this distance on one day in ten thousand.
ANOMALY_THRESHOLD = 4.85

# Converts the median absolute deviation (MAD) to a standard deviation for normally distributed data.
_MAD_TO_STDDEV = 1.4826

# Days with any absolute z-score above this are excluded from the covariance estimate.
_MAX_INLIER_Z_SCORE = 3

# Weight, in days, of the prior that the features are uncorrelated.
_PRIOR_DAYS = 10


def score_daily_anomalies(bars: DataFrame, min_days: int = 10) -> DataFrame:
    """Compute a robust Mahalanobis distance from each day's return, range, volume and trade count.

    ``<feature>_z`` is the robust z-score around the instrument's median, and ``main_cause`` names the
    largest in magnitude. ``anomaly_score`` also accounts for feature correlations, so normal volume
    in very few trades scores high. Instruments with fewer than ``min_days`` days get null scores.
    """
    features_df = build_usable_candles(
        bars, F.sum("number_of_trades").alias("trades")
    ).select(
        *DAY_KEY,
        ln(col("close_price") / previous_value("close_price")).alias("return"),
        ln(F.abs(col("high_price") / col("low_price") - 1) + _MIN_RANGE).alias("range"),
        log1p("volume").alias("volume"),
        log1p("trades").alias("trades"),
    )

    def compute_scores(*features: np.ndarray) -> list[np.ndarray]:
        min_spreads = _MIN_SPREADS.values()
        z_scores = [
            _compute_robust_z_scores(values, floor, min_days)
            for values, floor in zip(features, min_spreads, strict=True)
        ]
        return [*z_scores, _compute_mahalanobis_distances(np.stack(z_scores, axis=-1))]

    z_columns = {name: f"{name}_z" for name in _MIN_SPREADS}
    scored_df = with_daily_results(
        features_df,
        compute_scores,
        list(_MIN_SPREADS),
        [*z_columns.values(), "anomaly_score"],
    )
    causes = (
        struct(F.abs(z).alias("size"), lit(name).alias("name"))
        for name, z in z_columns.items()
    )
    anomaly_score = col("anomaly_score")
    return scored_df.select(
        *DAY_KEY,
        *z_columns.values(),
        anomaly_score,
        when(anomaly_score > 0, greatest(*causes)["name"]).alias("main_cause"),
        coalesce(anomaly_score > ANOMALY_THRESHOLD, lit(False)).alias("is_unusual"),
    )


def _compute_robust_z_scores(
    values: np.ndarray, min_spread: float, min_days: int
) -> np.ndarray:
    """Compute row-wise robust z-scores. Rows with fewer than ``min_days`` finite values are all NaN."""
    values = np.where(np.isfinite(values), values, np.nan)
    has_min_days = np.isfinite(values).sum(axis=1) >= min_days
    centred = values[has_min_days] - np.nanmedian(
        values[has_min_days], axis=1, keepdims=True
    )
    spread = _MAD_TO_STDDEV * np.nanmedian(np.abs(centred), axis=1, keepdims=True)
    z_scores = np.full_like(values, np.nan)
    z_scores[has_min_days] = centred / np.maximum(spread, min_spread)
    return z_scores


def _compute_mahalanobis_distances(z_scores: np.ndarray) -> np.ndarray:
    """Compute Mahalanobis distances for an (instruments, days, features) array. Missing z-scores count as 0."""
    is_scored = np.isfinite(z_scores).any(axis=-1)
    filled = np.nan_to_num(z_scores)
    is_inlier = is_scored & (np.abs(filled).max(axis=-1) <= _MAX_INLIER_Z_SCORE)
    inliers = filled * is_inlier[..., None]
    scatter = inliers.transpose(0, 2, 1) @ inliers + _PRIOR_DAYS * np.eye(
        z_scores.shape[-1]
    )
    covariance = scatter / (is_inlier.sum(axis=1) + _PRIOR_DAYS)[:, None, None]
    squared_distances = np.sum(filled @ np.linalg.inv(covariance) * filled, axis=-1)
    return np.where(is_scored, np.sqrt(squared_distances), np.nan)
