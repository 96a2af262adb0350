"""Checks on the inventory of delivered files. ``files`` is the ``feed_files`` table plus a ``data_lines`` column."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    format_string,
    lit,
    sequence,
    split,
)

from candlemill.functions.dates import (
    format_date,
    hour_of_day,
    is_clock_time,
    timestamp_at_minute,
)
from candlemill.functions.logic import first_matching_label
from candlemill.model import DELIVERY_COLUMNS, DEFAULT_HEADER
from candlemill.operators.backlog import get_processed_dates


def summarize_header_layouts(
    files: DataFrame,
    required: Sequence[str] = DELIVERY_COLUMNS.required,
    expected: Sequence[str] = DEFAULT_HEADER,
) -> DataFrame:
    """Summarize each distinct header layout: when it was in use, and its missing and unknown columns."""
    split_header = split("header_line", concat(lit(r"\Q"), "field_sep", lit(r"\E")))
    column_names = coalesce(split_header, array().cast("array<string>"))
    layouts = files.withColumns(
        {
            "column_list": array_join(column_names, ","),
            "missing_columns": array_join(
                array_except(lit(list(required)), column_names), ","
            ),
            "unknown_columns": array_join(
                F.filter(column_names, lambda name: ~name.isin(*expected)), ","
            ),
        }
    )
    return layouts.groupBy("column_list").agg(
        count("*").alias("files"),
        F.sum("data_lines").alias("data_lines"),
        F.min("last_modified").alias("first_seen"),
        F.max("last_modified").alias("last_seen"),
        F.min("missing_columns").alias("missing_columns"),
        F.min("unknown_columns").alias("unknown_columns"),
    )


def check_hourly_completeness(
    files: DataFrame,
    calendar: DataFrame,
    ledger: DataFrame,
    first_date: date,
    last_date: date,
    grace_minutes: int = 60,
) -> DataFrame:
    """Classify each trading hour's file as missing, late, empty or ok, and flag whether its date is in the ledger."""
    day = col("trade_date")
    hour = col("file_hour")
    expected_hours = _explode_trading_hours(
        calendar.filter(col("calendar_date").between(first_date, last_date))
    )
    status = first_matching_label(
        {
            "missing": col("last_modified").isNull(),
            "late": col("last_modified")
            > timestamp_at_minute(day, (hour + 1) * 60 + grace_minutes),
            "empty": col("data_lines") == 0,
        },
        otherwise="ok",
    )
    return (
        expected_hours.withColumn("object_key", _build_hourly_key(day, hour))
        .join(files, "object_key", "left")
        .join(get_processed_dates(ledger), col("source_date") == day, "left")
        .select(
            day,
            hour,
            status.alias("status"),
            coalesce("data_lines", lit(0)).alias("data_lines"),
            col("source_date").isNotNull().alias("day_recorded"),
        )
    )


def _explode_trading_hours(calendar: DataFrame) -> DataFrame:
    open_time = col("session_open")
    close_time = col("session_close")
    first_hour = hour_of_day(open_time)
    last_hour = hour_of_day(close_time)
    sessions = calendar.filter(
        col("is_trading_day")
        & is_clock_time(open_time)
        & is_clock_time(close_time)
        & (first_hour <= last_hour)
    )
    return sessions.select(
        "calendar_date", explode(sequence(first_hour, last_hour))
    ).toDF("trade_date", "file_hour")


def _build_hourly_key(day: Column, hour: Column) -> Column:
    return format_string("%1$s/%1$s_BARS_%2$02d.csv", format_date(day), hour)
