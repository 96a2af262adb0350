"""Queries that list and read a dataset's CSV deliveries, replayed as real files."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from candlemill.defaults import FIRST_DATE, TODAY
from candlemill.functions.dates import parse_date
from candlemill.model import DELIVERY_COLUMNS, LIVE_COLUMNS, DEFAULT_HEADER
from candlemill.operators.relational import rename_columns, union_by_name
from candlemill.sources.captured_feed import FeedReplay
from candlemill.sources.csv_files import CsvFiles
from candlemill.sources.deliveries import get_readable_bars, parse_deliveries
from candlemill.sources.listing import list_files_for_days, build_manifest
from candlemill.sources.tables import read_live_bars

KNOWN_COLUMNS = (*DEFAULT_HEADER, "TradingPhase")
MANIFEST_PREFIXES = ("2022-", "2022-04-13", "legacy/", "no-prefix/")
LOOKBACK_DATE = FIRST_DATE - timedelta(days=1)


def file_manifest(
    spark: SparkSession, data_dir: str, prefixes: Sequence[str] = MANIFEST_PREFIXES
) -> DataFrame:
    """List the source files under each key prefix, with their sizes in bytes."""
    return build_manifest(
        spark, FeedReplay.of_data_set(spark, data_dir).deliver().path, prefixes
    )


def csv_scan(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = KNOWN_COLUMNS
) -> DataFrame:
    """Read all files as string columns, using each file's charset and delimiter, and union them by name."""
    return CsvFiles(
        FeedReplay.of_data_set(spark, data_dir).deliver().listing()
    ).text_columns(columns)


def date_range_scan(
    spark: SparkSession, data_dir: str, first: date = LOOKBACK_DATE, last: date = TODAY
) -> DataFrame:
    """Read typed bars from the files dated ``first`` through ``last``. No other file is opened."""
    feed = FeedReplay.of_data_set(spark, data_dir).deliver()
    days = map(date.fromordinal, range(first.toordinal(), last.toordinal() + 1))
    return get_readable_bars(
        parse_deliveries(CsvFiles(list_files_for_days(spark, feed.path, days)))
    )


def delivered_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw Date value with its line count and parsed date (null if unparseable)."""
    grouped = csv_scan(spark, data_dir, ["Date"]).groupBy(
        col("Date").alias("date_text")
    )
    return grouped.agg(count("*").alias("lines")).withColumn(
        "parsed_date", parse_date(col("date_text"))
    )


def dated_file_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bars from all files with a date-prefixed key, renaming the columns to match the live feed."""
    feed = FeedReplay.of_data_set(spark, data_dir).deliver()
    bars = get_readable_bars(
        parse_deliveries(CsvFiles(list_files_for_days(spark, feed.path)))
    )
    return rename_columns(
        bars, dict(zip(DELIVERY_COLUMNS.required, LIVE_COLUMNS.required, strict=True))
    )


def bars_of_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union live and file-delivered bars. Live rows have ``received_at``; file rows have ``object_key``."""
    live_bars = read_live_bars(spark, data_dir).select(
        *LIVE_COLUMNS.required, "received_at"
    )
    return union_by_name([live_bars, dated_file_bars(spark, data_dir)])
