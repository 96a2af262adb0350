"""Trend indicators. Windows count the days on which an instrument has data and ignore calendar gaps."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    lag,
    lit,
    row_number,
    stddev_pop,
    when,
)

from candlemill.model import DAY_KEY
from candlemill.operators.histories import with_daily_results
from candlemill.operators.series import (
    day_number,
    trailing_window,
    compute_minute_prices,
    build_usable_candles,
)


def compute_moving_average_bands(
    bars: DataFrame, short_days: int = 5, long_days: int = 20, num_std: float = 2
) -> DataFrame:
    """Compute short and long SMAs of the close, with Bollinger Bands around the long SMA.

    Values are null until their window is full.
    """

    def over_full_window(aggregate: Column, window_days: int) -> Column:
        return when(
            day_number() >= window_days, aggregate.over(trailing_window(window_days))
        )

    rolling_stats = build_usable_candles(bars).select(
        *DAY_KEY,
        "close_price",
        over_full_window(avg("close_price"), short_days).alias(f"sma_{short_days}"),
        over_full_window(avg("close_price"), long_days).alias(f"sma_{long_days}"),
        (num_std * over_full_window(stddev_pop("close_price"), long_days)).alias(
            "width"
        ),
    )
    middle_band = col(f"sma_{long_days}")
    width = col("width")
    return rolling_stats.withColumns(
        {"upper_band": middle_band + width, "lower_band": middle_band - width}
    ).drop("width")


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Compute the fast and slow EMAs, MACD line and signal line over each instrument's full history."""

    def compute_macd_lines(closes: np.ndarray) -> list[np.ndarray]:
        fast_ema = _compute_ema(closes, fast)
        slow_ema = _compute_ema(closes, slow)
        macd_line = fast_ema - slow_ema
        return [fast_ema, slow_ema, macd_line, _compute_ema(macd_line, signal)]

    closes = build_usable_candles(bars).select(*DAY_KEY, "close_price")
    return with_daily_results(
        closes,
        compute_macd_lines,
        ["close_price"],
        [f"ema_{fast}", f"ema_{slow}", "macd", "macd_signal"],
    )


def compute_closing_rsi(bars: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index (RSI) over each full minute series, as of each day's close.

    The smoothing is linear, so each day updates an average as ``average * decay + added``. Spark
    computes these terms for all days in parallel, which leaves one sequential step per day.
    """

    def compute_rsi(
        decay: np.ndarray, gain_added: np.ndarray, loss_added: np.ndarray
    ) -> list[np.ndarray]:
        avg_gain = _solve_linear_recurrence(decay, gain_added)
        avg_loss = _solve_linear_recurrence(decay, loss_added)
        return [
            np.divide(
                100 * avg_gain,
                avg_gain + avg_loss,
                out=np.full_like(avg_gain, 50),
                where=avg_gain + avg_loss > 0,
            )
        ]

    smoothing_terms = _compute_daily_smoothing_terms(
        compute_minute_prices(bars), period
    )
    daily_rsi = with_daily_results(
        smoothing_terms, compute_rsi, ["decay", "gain_added", "loss_added"], ["rsi"]
    )
    return daily_rsi.select(
        *DAY_KEY,
        "price_moves",
        when(col("price_moves") >= period, col("rsi")).alias("rsi"),
    )


def _compute_daily_smoothing_terms(prices: DataFrame, period: int) -> DataFrame:
    """Compute each day's decay factor and its contributions to the average gain and loss."""
    # One row per traded minute, so partition size is bounded by the calendar, not by the bar count.
    minute_window = Window.partitionBy("isin").orderBy("trade_date", "minute")
    move = col("move")
    move_no = col("move_no")
    last_move_no = col("last_no")
    decay_factor = lit((period - 1) / period)
    # The first moves seed the average as a simple mean, so they only start to decay after move `period`.
    weight = (
        F.pow(
            decay_factor,
            greatest(last_move_no, lit(period)) - greatest(move_no, lit(period)),
        )
        / period
    )
    moves = prices.withColumns(
        {
            "move": col("price") - lag("price").over(minute_window),
            "move_no": row_number().over(minute_window) - 1,
        }
    )
    return (
        moves.withColumn("last_no", F.max(move_no).over(Window.partitionBy(*DAY_KEY)))
        .groupBy(*DAY_KEY)
        .agg(
            F.max(move_no).cast("bigint").alias("price_moves"),
            F.pow(decay_factor, count_if(move_no > period)).alias("decay"),
            F.sum(greatest(move, lit(0.0)) * weight).alias("gain_added"),
            F.sum(greatest(-move, lit(0.0)) * weight).alias("loss_added"),
        )
    )


def _compute_ema(values: np.ndarray, span: int) -> np.ndarray:
    ema = values.copy()
    for day in range(1, values.shape[1]):
        previous_ema = ema[:, day - 1]
        ema[:, day] = previous_ema + (values[:, day] - previous_ema) * 2 / (span + 1)
    return ema


def _solve_linear_recurrence(decay: np.ndarray, increments: np.ndarray) -> np.ndarray:
    total = increments.copy()
    for day in range(1, increments.shape[1]):
        total[:, day] += total[:, day - 1] * decay[:, day]
    return total
