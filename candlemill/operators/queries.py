"""Queries for a dataset's daily report and each intermediate step, for tracing how a value is derived."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from candlemill.defaults import FIRST_DATE
from candlemill.functions.dates import format_date, format_timestamp
from candlemill.model import DAY_KEY, LIVE_COLUMNS, REPORT_COLUMNS
from candlemill.operators import backlog
from candlemill.operators.bars import drop_incomplete, standardize_bars
from candlemill.operators.candles import (
    OHLCV_COLUMNS,
    compute_daily_ohlcv,
    with_daily_metrics,
)
from candlemill.operators.relational import rename_columns, select_columns
from candlemill.operators.report import (
    build_report,
    round_measures,
    trim_lookback,
    with_change,
)
from candlemill.operators.series import previous_value
from candlemill.sources.tables import read_live_bars, read_table


def daily_report(
    spark: SparkSession, data_dir: str, first_date: date = FIRST_DATE
) -> DataFrame:
    """Compute each instrument's daily open, close, low, high, volume and change from the live feed."""
    return build_report(read_live_bars(spark, data_dir), first_date)


def source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bars, projected to the nine columns that the report reads."""
    return select_columns(read_live_bars(spark, data_dir), LIVE_COLUMNS.required)


def complete_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that the report uses: those with a value in all nine required columns."""
    return drop_incomplete(source_columns(spark, data_dir))


def renamed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete bars with low, high and volume renamed to the report's column names."""
    column_mapping = {
        "min_price": REPORT_COLUMNS.low_price,
        "max_price": REPORT_COLUMNS.high_price,
        "traded_volume": REPORT_COLUMNS.volume,
    }
    return rename_columns(complete_bars(spark, data_dir), column_mapping)


def rounded_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete bars with prices rounded to cents using the report's rounding rules."""
    return round_measures(complete_bars(spark, data_dir))


def bars_with_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete bar with its instrument's daily opening price."""
    return _bars_with_measures(spark, data_dir, "open_price")


def bars_with_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete bar with its instrument's daily closing price."""
    return _bars_with_measures(spark, data_dir, "close_price")


def bar_open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete bar with its instrument's daily opening and closing prices."""
    return _bars_with_measures(spark, data_dir, "open_price", "close_price")


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded OHLCV values for each instrument-day."""
    return compute_daily_ohlcv(
        standardize_bars(read_live_bars(spark, data_dir))
    ).select(*DAY_KEY, *OHLCV_COLUMNS)


def previous_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's open with the previous trade date and open used to compute its change."""
    return daily_candles(spark, data_dir).select(
        *DAY_KEY,
        "open_price",
        previous_value("trade_date").alias("previous_date"),
        previous_value("open_price").alias("previous_open"),
    )


def reported_opens(
    spark: SparkSession, data_dir: str, first_date: date = FIRST_DATE
) -> DataFrame:
    """Return ``previous_opens`` from ``first_date`` onward. Previous values may come from earlier dates."""
    return trim_lookback(previous_opens(spark, data_dir), first_date)


def unrounded_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percent change in each day's open, before rounding."""
    return with_change(daily_candles(spark, data_dir)).select(
        *DAY_KEY, "open_price", "change_pct"
    )


def build_instrument_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a calendar spine for each instrument, from its first bar's date through its last."""
    date_ranges = (
        drop_incomplete(read_live_bars(spark, data_dir), DAY_KEY)
        .groupBy("isin")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )
    return backlog.build_calendar_spine(date_ranges).select("isin", "source_date")


def get_last_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date in the live feed with its latest arrival time, in the ledger's string formats."""
    return (
        drop_incomplete(read_live_bars(spark, data_dir), ["trade_date"])
        .groupBy("trade_date")
        .agg(format_timestamp(F.max("received_at")).alias("last_received"))
        .select(format_date(col("trade_date")).alias("source_date"), "last_received")
    )


def get_processed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates recorded in the ledger, with their live bar counts."""
    processed_dates = backlog.get_processed_dates(
        read_table(spark, data_dir, "run_ledger")
    )
    return _with_bar_counts(processed_dates, read_live_bars(spark, data_dir))


def find_first_missing_day(
    spark: SparkSession, data_dir: str, first_date: date = FIRST_DATE
) -> DataFrame:
    """Find the earliest unrecorded date up to the live feed's last date. The result is empty when caught up."""
    ledger = read_table(spark, data_dir, "run_ledger")
    return backlog.find_first_missing_date(
        _get_date_bounds(read_live_bars(spark, data_dir), first_date), ledger
    )


def get_days_to_record(
    spark: SparkSession, data_dir: str, first_date: date = FIRST_DATE
) -> DataFrame:
    """Return the dates that a run through the live feed's last date would record, with their bar counts."""
    bars = read_live_bars(spark, data_dir)
    ledger = read_table(spark, data_dir, "run_ledger")
    pending_window = backlog.get_pending_window(
        _get_date_bounds(bars, first_date), ledger
    )
    return _with_bar_counts(backlog.get_dates_to_record(pending_window), bars)


def _bars_with_measures(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    bars = with_daily_metrics(
        standardize_bars(read_live_bars(spark, data_dir)), *measures
    )
    selected_df = bars.select(
        *DAY_KEY, "bar_time", "start_price", "end_price", "traded_volume", *measures
    )
    return rename_columns(selected_df, REPORT_COLUMNS.mapping)


def _get_date_bounds(bars: DataFrame, first_date: date) -> DataFrame:
    return bars.agg(
        lit(first_date).alias("first_date"), F.max("trade_date").alias("last_date")
    )


def _with_bar_counts(dates_df: DataFrame, bars: DataFrame) -> DataFrame:
    bar_counts = bars.groupBy(col("trade_date").alias("source_date")).count()
    return dates_df.join(bar_counts, "source_date", "left").select(
        "source_date", coalesce("count", lit(0)).alias("bars")
    )
