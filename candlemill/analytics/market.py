"""Daily cross-sectional analytics that compare instruments with each other and with the market."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    floor,
    lead,
    lit,
    product,
    row_number,
    try_divide,
    var_pop,
    when,
)

from candlemill.functions.numbers import clamp
from candlemill.model import DAY_KEY
from candlemill.operators.running import with_running_totals
from candlemill.operators.series import (
    MAX_PLAUSIBLE_RETURN,
    compute_daily_returns,
    instrument_window,
    previous_value,
    build_usable_candles,
)
from candlemill.runtime import materialize


def find_top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers, breaking ties by ascending ISIN.

    Spark also applies the rank limit before the shuffle, so each task only shuffles its local top N.
    """
    daily_return = col("daily_return")
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs(daily_return).desc(), "isin"
    )
    return (
        compute_daily_returns(bars)
        .filter(daily_return != 0)
        .withColumn("side", when(daily_return > 0, "gainer").otherwise("loser"))
        .withColumn("mover_rank", row_number().over(rank_window))
        .filter(col("mover_rank") <= top_n)
        .select("trade_date", "side", "mover_rank", "isin", "close_price", daily_return)
    )


def compute_market_breadth(bars: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Count daily advancers and decliners, and compound clamped returns into an equal-weight index."""
    daily_return = col("daily_return")
    daily_breadth = (
        compute_daily_returns(bars)
        .groupBy("trade_date")
        .agg(
            count("*").alias("instruments"),
            count_if(daily_return > 0).alias("advancers"),
            count_if(daily_return < 0).alias("decliners"),
            count_if(daily_return == 0).alias("unchanged"),
            coalesce(avg(clamp(daily_return, MAX_PLAUSIBLE_RETURN)), lit(0.0)).alias(
                "market_return"
            ),
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    cumulative_growth = product(1 + col("market_return")).over(
        Window.orderBy("trade_date")
    )
    return daily_breadth.withColumn("index_level", base_level * cumulative_growth)


def compute_market_betas(bars: DataFrame, min_days: int = 20) -> DataFrame:
    """Fit a least-squares regression of each instrument's clamped returns on the mean market return."""
    instrument_return = col("own")
    market_return = col("market")
    clamped_return = clamp(col("daily_return"), MAX_PLAUSIBLE_RETURN).alias("own")
    # Materialize so that computing the market mean does not rescan the bars.
    returns = materialize(
        compute_daily_returns(bars)
        .select(*DAY_KEY, clamped_return)
        .filter(instrument_return.isNotNull())
    )
    market_returns = returns.groupBy("trade_date").agg(
        avg(instrument_return).alias("market")
    )

    def variance_unless_constant(values: Column) -> Column:
        return when(F.min(values) < F.max(values), var_pop(values))

    covariance = covar_pop(instrument_return, market_return)
    beta = try_divide(covariance, variance_unless_constant(market_return))
    return (
        returns.join(market_returns, "trade_date")
        .groupBy("isin")
        .agg(
            count("*").alias("return_days"),
            beta.alias("beta"),
            (avg(instrument_return) - beta * avg(market_return)).alias("alpha"),
            try_divide(
                beta * covariance, variance_unless_constant(instrument_return)
            ).alias("r_squared"),
        )
        .filter(col("return_days") >= min_days)
    )


def compute_momentum_quintiles(bars: DataFrame, lookback_days: int = 20) -> DataFrame:
    """Bucket instruments into daily momentum quintiles and compute each quintile's mean forward return."""
    close = col("close_price")
    signals = build_usable_candles(bars).select(
        *DAY_KEY,
        (close / previous_value(close, lookback_days) - 1).alias("momentum"),
        (lead(close).over(instrument_window()) / close - 1).alias("forward_return"),
        lit(1).alias("instruments"),
    )
    valid_signals = signals.filter(col("momentum").isNotNull())
    ranked = with_running_totals(
        valid_signals, ["trade_date"], ["momentum", "isin"], ["instruments"]
    )
    quintile = (
        floor(5 * (col("running_instruments") - 1) / col("total_instruments")) + 1
    )
    return ranked.groupBy("trade_date", quintile.cast("int").alias("quintile")).agg(
        count("*").alias("instruments"),
        avg("momentum").alias("mean_momentum"),
        avg("forward_return").alias("mean_forward_return"),
    )
