"""Price normalization across days, currencies, corporate actions and trading gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    date_sub,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    product,
    sequence,
    struct,
    try_divide,
    when,
)

from candlemill.functions.logic import first_matching_label
from candlemill.functions.numbers import is_finite_positive, percent_change, sum_or_zero
from candlemill.model import DAY_KEY
from candlemill.operators.backlog import explode_dates
from candlemill.operators.bars import standardize_bars, filter_usable_bars
from candlemill.operators.candles import (
    OHLCV_COLUMNS,
    compute_daily_ohlcv,
    aggregate_bars,
    merge_candles,
    time_price_struct,
    with_open_close_prices,
)
from candlemill.operators.relational import union_by_name
from candlemill.operators.report import round_measures
from candlemill.operators.series import (
    instrument_window,
    previous_value,
    build_usable_candles,
)


def compute_close_to_close_changes(bars: DataFrame) -> DataFrame:
    """Compute the close-to-close change and its overnight and intraday components from complete bars."""
    open_price = col("open_price")
    close_price = col("close_price")
    previous_close = col("previous_close")
    daily_candles = compute_daily_ohlcv(standardize_bars(bars)).withColumns(
        {
            "previous_date": previous_value("trade_date"),
            "previous_close": previous_value(close_price),
        }
    )
    changes = daily_candles.select(
        *DAY_KEY,
        "previous_date",
        open_price,
        close_price,
        percent_change(close_price, previous_close).alias("close_change_pct"),
        percent_change(open_price, previous_close).alias("overnight_pct"),
        percent_change(close_price, open_price).alias("intraday_pct"),
    )
    return round_measures(changes)


def compute_daily_candles_in_euros(bars: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Compute daily candles in euros at the latest known FX rate. Bars without a rate are only counted.

    Dividing by a positive rate preserves price ordering, so conversion can run after aggregation.
    """
    rate = col("rate")

    def convert_to_euros(struct_name: str) -> Column:
        return when(
            rate.isNotNull(),
            time_price_struct(col(struct_name)["at"], col(struct_name)["price"] / rate),
        )

    candles = aggregate_bars(
        filter_usable_bars(bars), [*DAY_KEY, "currency"], time="minute"
    )
    converted = _with_fx_rate(candles, fx_rates).withColumns(
        {
            "opening": convert_to_euros("opening"),
            "closing": convert_to_euros("closing"),
            "low_price": col("low_price") / rate,
            "high_price": col("high_price") / rate,
            "volume": when(rate.isNotNull(), col("volume")).otherwise(0),
        }
    )
    unconverted_count = sum_or_zero(when(rate.isNull(), col("bars"))).alias(
        "unconverted_bars"
    )
    daily_candles = with_open_close_prices(
        merge_candles(converted, DAY_KEY, unconverted_count)
    )
    return daily_candles.select(*DAY_KEY, *OHLCV_COLUMNS, "unconverted_bars")


def compute_adjusted_closes(bars: DataFrame, corporate_actions: DataFrame) -> DataFrame:
    """Back-adjust closes by the factors of all later splits and dividends, and compute adjusted returns.

    Actions are deduplicated to their latest announcement and dropped if it has no positive factor.
    """
    latest_factor = max_by("price_factor", struct("announced_at", "action_id"))
    actions = (
        corporate_actions.groupBy(
            "isin", col("ex_date").alias("trade_date"), "action_type"
        )
        .agg(latest_factor.alias("factor"))
        .filter(is_finite_positive(col("factor")))
    )
    timeline = union_by_name(
        [build_usable_candles(bars).select(*DAY_KEY, "close_price"), actions]
    )
    # In descending date order, a close sorts before same-day actions because they do not apply to it.
    adjustment_window = Window.partitionBy("isin").orderBy(
        desc("trade_date"), asc_nulls_first("action_type")
    )
    adjusted_close = col("adjusted_close")
    return (
        timeline.withColumn(
            "adjustment", coalesce(product("factor").over(adjustment_window), lit(1.0))
        )
        .filter(col("close_price").isNotNull())
        .withColumn("adjusted_close", col("close_price") * col("adjustment"))
        .withColumn(
            "adjusted_return",
            try_divide(adjusted_close, previous_value(adjusted_close)) - 1,
        )
        .drop("action_type", "factor")
    )


def find_unexplained_jumps(
    adjusted_closes: DataFrame, min_ratio: float = 1.1
) -> DataFrame:
    """Find adjusted closes that moved by at least ``min_ratio`` in either direction and assign a ``verdict``.

    A ``spike`` is reversed by the next day's ``recovery`` and suggests a bad tick. A ``lasting`` jump
    indicates news, or a split or bonus issue with no announcement on record. A last-day jump is ``open``.
    """

    def meets_jump_threshold(price_a: Column, price_b: Column) -> Column:
        return (
            greatest(try_divide(price_a, price_b), try_divide(price_b, price_a))
            >= min_ratio
        )

    close = col("adjusted_close")
    close_lag1 = previous_value(close)
    close_lag2 = previous_value(close, 2)
    next_close = lead(close).over(instrument_window())
    rules = {
        "recovery": ~meets_jump_threshold(close, close_lag2),
        "spike": ~meets_jump_threshold(next_close, close_lag1),
        "open": next_close.isNull(),
    }
    classified = adjusted_closes.withColumns(
        {
            "verdict": first_matching_label(rules, "lasting"),
            "is_jump": meets_jump_threshold(close, close_lag1),
        }
    )
    return classified.filter("is_jump").select(
        *DAY_KEY, "close_price", "adjusted_return", "verdict"
    )


def forward_fill_trading_days(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Forward-fill closes to every trading day between each instrument's first and last trade."""
    trading_days = calendar.filter("is_trading_day").select(
        col("calendar_date").alias("trade_date")
    )
    calendar_start, calendar_end = trading_days.agg(
        F.min("trade_date"), F.max("trade_date")
    ).first()
    day_before_next_trade = date_sub(lead("trade_date").over(instrument_window()), 1)
    validity_intervals = build_usable_candles(bars).select(
        "isin",
        "close_price",
        "volume",
        col("trade_date").alias("price_date"),
        coalesce(day_before_next_trade, "trade_date").alias("valid_through"),
    )
    # Clip intervals to the calendar range so that a mistyped year cannot explode into centuries of rows.
    covered_days = explode_dates(
        greatest("price_date", lit(calendar_start)),
        least("valid_through", lit(calendar_end)),
    )
    stale_days = datediff("trade_date", "price_date")
    return (
        validity_intervals.withColumn("trade_date", covered_days)
        .join(trading_days, "trade_date", "left_semi")
        .select(
            *DAY_KEY,
            "close_price",
            "price_date",
            stale_days.alias("stale_days"),
            when(stale_days == 0, col("volume")).otherwise(0).alias("volume"),
        )
    )


def build_hourly_snapshots(
    bars: DataFrame, first_hour: int = 8, last_hour: int = 16
) -> DataFrame:
    """Return each instrument's last price before every full hour on days it traded, with no staleness limit.

    Bars are first reduced to the last quote before each snapshot. Each quote is forward-filled until the
    next one that day. Snapshots before a day's first quote use the last price from an earlier day.
    """
    next_full_hour = floor(col("minute") / 60).cast("int") + 1
    slot = least(greatest(next_full_hour, lit(first_hour)), lit(last_hour + 1))
    candles = aggregate_bars(
        filter_usable_bars(bars).withColumn("slot", slot),
        [*DAY_KEY, "slot"],
        time="minute",
    )
    quote = struct("trade_date", "slot", "closing.*")
    quotes = candles.withColumn("quote", quote)

    quote_window = Window.partitionBy("isin").orderBy("trade_date", "slot")
    trade_date = col("trade_date")
    hour = col("snapshot_hour")
    fill_start = when(col("prior.trade_date") == trade_date, col("slot")).otherwise(
        first_hour
    )
    fill_end = when(
        col("next.trade_date") == trade_date, col("next.slot") - 1
    ).otherwise(last_hour)
    as_of_quote = when(hour >= col("slot"), col("quote")).otherwise(col("prior"))
    age_minutes = (
        datediff(trade_date, as_of_quote["trade_date"]).cast("bigint") * 24 * 60
        + hour * 60
        - as_of_quote["at"]
    )
    return (
        quotes.withColumns(
            {
                "prior": lag("quote").over(quote_window),
                "next": lead("quote").over(quote_window),
            }
        )
        .withColumn(
            "snapshot_hour",
            explode(when(fill_start <= fill_end, sequence(fill_start, fill_end))),
        )
        .select(
            *DAY_KEY,
            hour,
            as_of_quote["price"].alias("last_price"),
            age_minutes.alias("age_minutes"),
        )
    )


def _with_fx_rate(df: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add ``rate``: the units of ``currency`` per euro as of ``trade_date``, null if unknown.

    Each rate is forward-filled until the next one, which turns the as-of lookup into an equi-join
    with one row per currency and day.
    """
    next_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    rates = (
        fx_rates.filter(is_finite_positive(col("units_per_eur")))
        .groupBy("currency", "rate_date")
        .agg(
            F.max(struct("published_at", "units_per_eur"))["units_per_eur"].alias(
                "rate"
            )
        )
        .withColumn("valid_through", date_sub(next_date, 1))
    )
    valid_from = col("rate_date")
    valid_through = col("valid_through")
    daily_rates = rates.select(
        "currency", "rate", explode_dates(valid_from, valid_through).alias("trade_date")
    )
    latest_rates = rates.filter(valid_through.isNull()).select(
        "currency", valid_from, col("rate").alias("latest")
    )
    rate = (
        when(col("currency") == "EUR", 1.0)
        .when(col("trade_date") >= valid_from, col("latest"))
        .otherwise(col("rate"))
    )
    joined = df.join(daily_rates, ["currency", "trade_date"], "left").join(
        latest_rates, "currency", "left"
    )
    return joined.select(*df.columns, rate.alias("rate"))
