"""Volatility and drawdown metrics per instrument."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, ln, sqrt, stddev_samp, struct, when

from candlemill.model import DAY_KEY
from candlemill.operators.series import (
    compute_daily_returns,
    day_number,
    trailing_window,
    compute_minute_prices,
    build_usable_candles,
)

TRADING_DAYS_PER_YEAR = 252


def compute_rolling_volatility(bars: DataFrame, window_days: int = 20) -> DataFrame:
    """Compute annualised volatility and the worst return over each full window of ``window_days`` returns."""
    window = trailing_window(window_days)
    volatility = stddev_samp("daily_return").over(window) * math.sqrt(
        TRADING_DAYS_PER_YEAR
    )
    rolling_stats = compute_daily_returns(bars).select(
        *DAY_KEY,
        volatility.alias("volatility"),
        F.min("daily_return").over(window).alias("worst_return"),
        day_number().alias("day_no"),
    )
    return rolling_stats.filter(col("day_no") > window_days).drop("day_no")


def realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute the square root of the summed squared log returns between traded minutes, per instrument-day."""
    previous_price = lag("price").over(Window.partitionBy(*DAY_KEY).orderBy("minute"))
    log_return = col("move")
    return (
        compute_minute_prices(bars)
        .withColumn("move", ln(col("price") / previous_price))
        .groupBy(*DAY_KEY)
        .agg(
            count("*").alias("traded_minutes"),
            sqrt(F.sum(log_return * log_return)).alias("realized_volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each instrument's maximum drawdown on closing prices, with peak, trough and recovery dates."""
    trade_date = col("trade_date")
    close = col("close_price")
    trough = col("worst")
    running_peak = F.max(struct(close, trade_date)).over(trailing_window())
    drawdown = (close / col("peak.close_price") - 1).alias("drawdown")
    is_recovered = (trade_date > trough["trade_date"]) & (
        close >= trough["peak"]["close_price"]
    )
    has_drawdown = trough["drawdown"] < 0
    return (
        build_usable_candles(bars)
        .withColumn("peak", running_peak)
        .withColumn(
            "worst",
            F.min(struct(drawdown, trade_date, "peak")).over(
                Window.partitionBy("isin")
            ),
        )
        .groupBy("isin", trough)
        .agg(F.min(when(is_recovered, trade_date)).alias("recovered"))
        .select(
            "isin",
            trough["drawdown"].alias("max_drawdown"),
            when(has_drawdown, trough["peak"]["trade_date"]).alias("peak_date"),
            when(has_drawdown, trough["trade_date"]).alias("trough_date"),
            when(has_drawdown, col("recovered")).alias("recovery_date"),
        )
    )
