"""Data quality queries over a dataset."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, split

from candlemill.defaults import FIRST_DATE, TODAY
from candlemill.operators.report import build_report
from candlemill.quality import audits, cleaning, deliveries, ledger_audit, validation
from candlemill.runtime import new_workspace_path
from candlemill.sinks.files import store
from candlemill.sources.captured_feed import FeedReplay, read_captured_files
from candlemill.sources.csv_files import CsvFiles
from candlemill.sources.deliveries import malformed_lines, parse_deliveries
from candlemill.sources.queries import dated_file_bars
from candlemill.sources.tables import read_live_bars, read_table


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every line that cannot be parsed as a bar, with its source file and the reason."""
    with FeedReplay.of_data_set(spark, data_dir).deliver() as feed:
        lines = malformed_lines(parse_deliveries(CsvFiles(feed.listing())))
        return store(lines.hint("rebalance"), new_workspace_path(spark, "quarantine"))


def bar_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the live bars into clean and quarantine tables, and return one row per violation."""
    calendar = read_table(spark, data_dir, "market_calendar")
    quarantine = validation.validate_bars(
        read_live_bars(spark, data_dir),
        calendar,
        new_workspace_path(spark, "validated"),
    )
    violation = explode(split("violations", ",")).alias("violation")
    return quarantine.select(
        "isin", "security_id", "trade_date", "bar_time", "received_at", violation
    )


def incomplete_bar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily impact on the report of dropping bars with missing values."""
    return audits.audit_incomplete_bars(read_live_bars(spark, data_dir))


def repeated_bar_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate and corrected bars inflate the reported volume per instrument and day."""
    return audits.audit_duplicate_bars(read_live_bars(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile bar arrival delays per day, to help decide when a day can be finalized."""
    return audits.profile_arrival_delays(read_live_bars(spark, data_dir))


def bad_tick_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers relative to each instrument's daily median, such as misplaced decimal points."""
    return audits.detect_bad_ticks(read_live_bars(spark, data_dir))


def clean_daily_report(
    spark: SparkSession, data_dir: str, first_date: date = FIRST_DATE
) -> DataFrame:
    """Build the daily report, excluding invalid bars, superseded versions and bad ticks."""
    calendar = read_table(spark, data_dir, "market_calendar")
    return build_report(
        cleaning.clean_bars(read_live_bars(spark, data_dir), calendar), first_date
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily closes between the CSV deliveries and the live feed, flagging price breaks."""
    return audits.reconcile_closes(
        dated_file_bars(spark, data_dir), read_live_bars(spark, data_dir)
    )


def ledger_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's ledger entries with its published reports."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("run_ledger", "report_history", "market_calendar")
    )
    return ledger_audit.audit_ledger(*tables)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the header layouts of the delivered files and any required columns they are missing."""
    return deliveries.summarize_header_layouts(read_captured_files(spark, data_dir))


def delivery_completeness(
    spark: SparkSession,
    data_dir: str,
    first_date: date = FIRST_DATE,
    today: date = TODAY,
) -> DataFrame:
    """Check whether each trading hour's file arrived on time and whether its date is in the ledger."""
    calendar, ledger = (
        read_table(spark, data_dir, name) for name in ("market_calendar", "run_ledger")
    )
    return deliveries.check_hourly_completeness(
        read_captured_files(spark, data_dir), calendar, ledger, first_date, today
    )
