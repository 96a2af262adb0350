"""Strategy backtests and portfolio risk. ``adjusted_closes`` is the output of ``compute_adjusted_closes``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    last,
    lead,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from candlemill.operators.series import day_number, preceding_window, previous_value
from candlemill.runtime import materialize

# Adjusted prices are floating-point products, so equal prices may differ by rounding error.
_TOLERANCE = 1e-9


def compute_breakout_positions(
    adjusted_closes: DataFrame,
    entry_days: int = 20,
    exit_days: int = 10,
    cost_rate: float = 0.001,
) -> DataFrame:
    """Return the positions from buying above the ``entry_days`` high and selling below the ``exit_days`` low.

    Trades execute at the next close after their signal, and each incurs a transaction cost of ``cost_rate``.
    Open positions have a null ``exit_date`` and are marked at the last price. Position state depends only
    on the latest prior signal, so window functions suffice and no day-by-day loop is needed.
    """
    price = col("adjusted_close")
    in_position = col("holds")
    buy_signal = (day_number() > entry_days) & (
        price * (1 - _TOLERANCE) > F.max(price).over(preceding_window(entry_days))
    )
    sell_signal = (day_number() > exit_days) & (
        price < F.min(price).over(preceding_window(exit_days)) * (1 - _TOLERANCE)
    )
    trade_window = Window.partitionBy("isin").orderBy("trade_date")
    exit_price = coalesce(lead(price).over(trade_window), "last_price")
    trades = (
        adjusted_closes.withColumn(
            "signal", when(buy_signal, True).when(sell_signal, False)
        )
        .withColumn(
            "holds",
            coalesce(
                last("signal", ignorenulls=True).over(preceding_window()), lit(False)
            ),
        )
        .withColumn(
            "last_price", max_by(price, "trade_date").over(Window.partitionBy("isin"))
        )
        .withColumn("is_trade", in_position != previous_value(in_position))
        .filter("is_trade")
        .withColumns(
            {
                "exit_date": lead("trade_date").over(trade_window),
                "exit_price": exit_price,
            }
        )
    )
    return trades.filter(in_position).select(
        "isin",
        col("trade_date").alias("entry_date"),
        price.alias("entry_price"),
        "exit_date",
        "exit_price",
        (col("exit_price") * (1 - cost_rate) / (price * (1 + cost_rate)) - 1).alias(
            "net_return"
        ),
    )


def value_at_risk(
    adjusted_closes: DataFrame,
    calendar: DataFrame,
    num_scenarios: int = 40,
    tail_size: int = 2,
) -> DataFrame:
    """Compute the value at risk (VaR) of each day's equal-weight portfolio by historical simulation.

    The portfolio is revalued on each of the last ``num_scenarios`` trading days. Expected shortfall is the
    mean of the ``tail_size`` largest losses, and VaR is the next largest loss. ``breached`` flags whether
    the following day's loss exceeded the VaR. Missing returns are treated as zero.
    """
    trading_days = calendar.filter("is_trading_day").select(
        col("calendar_date").alias("trade_date")
    )
    returns = materialize(
        adjusted_closes.select("isin", "trade_date", "adjusted_return").join(
            trading_days, "trade_date"
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    date_window = Window.orderBy("trade_date")
    indexed_days = (
        returns.groupBy("trade_date")
        .agg(count("*").alias("instruments"))
        .withColumns(
            {
                "day_no": row_number().over(date_window),
                "has_next": lead("trade_date").over(date_window).isNotNull(),
            }
        )
    )

    scenario_window = (
        Window.partitionBy("isin").orderBy("day_no").rangeBetween(1 - num_scenarios, 1)
    )
    window_returns = collect_list(
        struct(col("day_no").alias("priced_on"), "adjusted_return")
    ).over(scenario_window)
    holdings = (
        returns.join(indexed_days, "trade_date")
        .withColumn("nearby", window_returns)
        .filter(col("day_no") > num_scenarios)
    )
    losses = (
        holdings.select(*indexed_days.columns, inline("nearby"))
        .groupBy(*indexed_days.columns, "priced_on")
        .agg(
            (coalesce(-F.sum("adjusted_return"), lit(0.0)) / col("instruments")).alias(
                "loss"
            )
        )
    )

    is_historical = col("priced_on") <= col("day_no")
    historical_losses = collect_list(when(is_historical, col("loss")))
    losses_desc = sort_array(
        concat(
            historical_losses,
            array_repeat(lit(0.0), num_scenarios - size(historical_losses)),
        ),
        asc=False,
    )
    next_loss = coalesce(F.max(when(~is_historical, col("loss"))), lit(0.0))
    risk_metrics = losses.groupBy("trade_date", "instruments", "has_next").agg(
        losses_desc[tail_size].alias("value_at_risk"),
        (sum(losses_desc[rank] for rank in range(tail_size)) / tail_size).alias(
            "expected_shortfall"
        ),
        when(col("has_next"), next_loss).alias("next_loss"),
    )
    return risk_metrics.drop("has_next").withColumn(
        "breached", col("next_loss") - col("value_at_risk") > _TOLERANCE
    )
