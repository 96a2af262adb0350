"""Queries that fit each model to a dataset's live feed with default parameters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.models import anomalies, factors, forecasts, garch, segments
from candlemill.sources.tables import read_live_bars

FIRST_HELD_OUT_DATE = date(2022, 7, 1)


def volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FIRST_HELD_OUT_DATE
) -> DataFrame:
    """Forecast each instrument's daily volume from ``cutoff`` onward, training on earlier days."""
    return forecasts.forecast_volumes(read_live_bars(spark, data_dir), cutoff)


def large_move_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = FIRST_HELD_OUT_DATE
) -> DataFrame:
    """Predict the probability of a move larger than 2% from ``cutoff`` onward, training on earlier days."""
    return forecasts.forecast_large_moves(read_live_bars(spark, data_dir), cutoff)


def trading_pattern_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster instruments into four segments by their hourly trading activity."""
    return segments.cluster_profiles(
        segments.build_hourly_profiles(read_live_bars(spark, data_dir))
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three common factors that explain most of the daily returns."""
    return factors.compute_return_factors(read_live_bars(spark, data_dir))


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per instrument and forecast its next-day volatility."""
    return garch.fit_garch(read_live_bars(spark, data_dir))


def anomalous_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument-day's anomaly score, its main cause, and whether it needs review."""
    return anomalies.score_daily_anomalies(read_live_bars(spark, data_dir))
