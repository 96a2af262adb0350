"""Determine from the ledger which calendar dates still need processing.

``ranges`` is a DataFrame with ``first_date`` and ``last_date``. Extra columns are passed through, so
one query can plan many ranges. ``ledger`` holds the ledger's two string columns.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, explode, sequence, when

from candlemill.functions.dates import parse_date_prefix, parse_timestamp
from candlemill.runtime import create_local_df


def date_range(spark: SparkSession, first_date: date, last_date: date) -> DataFrame:
    """Create a single-row ``ranges`` DataFrame."""
    return create_local_df(
        spark, [(first_date, last_date)], "first_date date, last_date date"
    )


def explode_dates(first_date: Column, last_date: Column) -> Column:
    """Explode an inclusive date range. Reversed ranges yield no rows; a bare ``sequence`` would count down."""
    return explode(when(first_date <= last_date, sequence(first_date, last_date)))


def build_calendar_spine(ranges: DataFrame) -> DataFrame:
    """Expand each range to one row per calendar date, as ``source_date``."""
    return ranges.withColumn(
        "source_date", explode_dates(col("first_date"), col("last_date"))
    )


def ledger_entries(ledger: DataFrame) -> DataFrame:
    """Parse ledger rows into ``source_date`` and ``processed_at``. Unparseable values become null."""
    return ledger.select(
        parse_timestamp(col("source_date")).cast("date").alias("source_date"),
        parse_timestamp(col("datetime_of_processing")).alias("processed_at"),
    )


def get_processed_dates(ledger: DataFrame) -> DataFrame:
    """Return one row per recorded date, with its entry count and first and last processing times."""
    return (
        ledger_entries(ledger)
        .filter(col("source_date").isNotNull())
        .groupBy("source_date")
        .agg(
            count("*").alias("entries"),
            F.min("processed_at").alias("first_processed"),
            F.max("processed_at").alias("last_processed"),
        )
    )


def find_missing_dates(ranges: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the dates in each range that are missing from the ledger, including weekends."""
    return build_calendar_spine(ranges).join(
        ledger_entries(ledger), "source_date", "left_anti"
    )


def summarize_backlog(
    ranges: DataFrame, ledger: DataFrame, files: DataFrame
) -> DataFrame:
    """Count pending ``files`` and ``data_lines`` per missing date, and flag each range's earliest one."""
    file_counts = files.groupBy(
        parse_date_prefix(col("object_key")).alias("source_date")
    ).agg(count("*").alias("files"), F.sum("data_lines").alias("data_lines"))
    first_missing_date = F.min("source_date").over(Window.partitionBy(*ranges.columns))
    return (
        find_missing_dates(ranges, ledger)
        .join(file_counts, "source_date", "left")
        .fillna({"files": 0, "data_lines": 0})
        .withColumn("is_first", col("source_date") == first_missing_date)
        .drop("first_date", "last_date")
    )


def find_first_missing_date(ranges: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each range with its earliest missing date as ``first_report_date``, omitting ranges without gaps."""
    first_missing_date = F.min("source_date").alias("first_report_date")
    return (
        find_missing_dates(ranges, ledger)
        .groupBy(*ranges.columns)
        .agg(first_missing_date)
    )


def get_pending_window(
    ranges: DataFrame, ledger: DataFrame, lookback_days: int = 1
) -> DataFrame:
    """Return the dates that a run must scan for each range.

    All dates from the earliest gap onward are reprocessed, even if recorded, because later price changes
    depend on the missing date. The preceding ``lookback_days``, flagged ``is_lookback``, supply previous prices.
    """
    scan_start = date_sub("first_report_date", lookback_days)
    return (
        find_first_missing_date(ranges, ledger)
        .withColumn("source_date", explode_dates(scan_start, col("last_date")))
        .withColumn("is_lookback", col("source_date") < col("first_report_date"))
        .drop("first_date", "last_date")
    )


def get_dates_to_record(pending_window: DataFrame) -> DataFrame:
    """Return the non-lookback dates, which the run records in the ledger even if they had no data."""
    return pending_window.filter(~col("is_lookback")).drop("is_lookback")
