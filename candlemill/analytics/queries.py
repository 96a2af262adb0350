"""Analytics queries over a dataset's live feed, using default parameters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics import (
    indicators,
    market,
    portfolios,
    prices,
    resampling,
    risk,
    similarity,
    sketches,
    volumes,
)
from candlemill.defaults import FIRST_DATE
from candlemill.operators.report import trim_lookback
from candlemill.runtime import new_workspace_path
from candlemill.sinks.files import store
from candlemill.sources.tables import read_live_bars, read_table


def close_to_close_report(
    spark: SparkSession, data_dir: str, first_date: date = FIRST_DATE
) -> DataFrame:
    """Compute the change from the previous close, split into overnight and intraday components."""
    return trim_lookback(
        prices.compute_close_to_close_changes(read_live_bars(spark, data_dir)),
        first_date,
    )


def euro_converted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily prices in euros, converting foreign currencies at the latest known FX rate."""
    return prices.compute_daily_candles_in_euros(
        read_live_bars(spark, data_dir), read_table(spark, data_dir, "fx_rates")
    )


def adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute closes and returns adjusted for splits and dividends."""
    return prices.compute_adjusted_closes(
        read_live_bars(spark, data_dir),
        read_table(spark, data_dir, "corporate_actions"),
    )


def unexplained_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jumps of 10% or more that no corporate action explains, separating spikes from lasting moves."""
    return prices.find_unexplained_jumps(adjusted_closes(spark, data_dir))


def breakout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying 20-day highs and selling 10-day lows, reporting each position's return net of costs."""
    return portfolios.compute_breakout_positions(adjusted_closes(spark, data_dir))


def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market portfolio's daily 95% VaR and expected shortfall, and flag next-day breaches."""
    return portfolios.value_at_risk(
        adjusted_closes(spark, data_dir), read_table(spark, data_dir, "market_calendar")
    )


def calendar_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill closes to every trading day between each instrument's first and last trade."""
    return prices.forward_fill_trading_days(
        read_live_bars(spark, data_dir), read_table(spark, data_dir, "market_calendar")
    )


def hourly_price_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's last known price and its age at every full hour from 08:00 to 16:00."""
    return prices.build_hourly_snapshots(read_live_bars(spark, data_dir))


def intraday_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample bars into 5-minute and hourly candles."""
    return resampling.resample_intraday(read_live_bars(spark, data_dir))


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up bars into weekly and monthly candles."""
    return resampling.resample_by_period(read_live_bars(spark, data_dir))


def daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnover, trade count and volume-weighted average price per instrument-day."""
    return volumes.compute_daily_turnover(read_live_bars(spark, data_dir))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each instrument's volume into 30-minute time-of-day buckets."""
    return volumes.compute_volume_profile(read_live_bars(spark, data_dir))


def turnover_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank instruments by monthly turnover, with cumulative shares to show concentration."""
    return volumes.rank_by_turnover(read_live_bars(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose volume exceeds three times the instrument's mean over the preceding 20 days."""
    return volumes.find_volume_spikes(read_live_bars(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 10 gainers and losers."""
    return market.find_top_movers(read_live_bars(spark, data_dir))


def market_breadth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily advancers and decliners, and compute an equal-weight index."""
    return market.compute_market_breadth(read_live_bars(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's beta against the market."""
    return market.compute_market_betas(read_live_bars(spark, data_dir))


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean next-day return for each 20-day momentum quintile."""
    return market.compute_momentum_quintiles(read_live_bars(spark, data_dir))


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5- and 20-day SMAs of the close, with Bollinger Bands at two standard deviations."""
    return indicators.compute_moving_average_bands(read_live_bars(spark, data_dir))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of the close, the MACD line and its signal line."""
    return indicators.macd(read_live_bars(spark, data_dir))


def intraday_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index of each minute series as of each day's close."""
    return indicators.compute_closing_rsi(read_live_bars(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's annualised volatility and worst return over a rolling 20-day window."""
    return risk.compute_rolling_volatility(read_live_bars(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized volatility from minute-to-minute log returns."""
    return risk.realized_volatility(read_live_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's maximum drawdown on closing prices and its recovery date."""
    return risk.compute_max_drawdowns(read_live_bars(spark, data_dir))


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs with a return correlation of 0.8 or more over at least 40 common days."""
    return similarity.find_correlated_pairs(read_live_bars(spark, data_dir))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster instruments into connected components of the correlated-pairs graph."""
    return similarity.correlation_clusters(read_live_bars(spark, data_dir))


def approx_similar_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all pairs with a cosine similarity of 0.8 or more using locality-sensitive hashing."""
    return similarity.find_similar_pairs(read_live_bars(spark, data_dir))


def approx_active_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct instruments and instrument-minutes per day, week and month from stored sketches."""
    daily_sketches = sketches.build_daily_activity_sketches(
        read_live_bars(spark, data_dir)
    )
    return sketches.estimate_activity_by_period(
        store(daily_sketches, new_workspace_path(spark, "sketches"))
    )


def approx_turnover_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of bar turnover per security type and currency."""
    return sketches.estimate_turnover_quantiles(read_live_bars(spark, data_dir))
