"""Maintenance jobs over a dataset. Jobs that write a table read it back for their result."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from candlemill.defaults import FIRST_DATE
from candlemill.functions.dates import period_start, timestamp_literal
from candlemill.operators.queries import daily_report
from candlemill.plans.queries import initial_backfill
from candlemill.runtime import new_workspace_path
from candlemill.sinks.files import read_exports, store, write_partitioned_by_day
from candlemill.sources.captured_feed import FeedReplay
from candlemill.sources.csv_files import CsvFiles
from candlemill.sources.deliveries import parse_deliveries
from candlemill.sources.tables import read_live_bars, read_table
from candlemill.upkeep import archive, history, instruments
from candlemill.upkeep.bar_table import BarTable
from candlemill.upkeep.report_table import ReportTable
from candlemill.upkeep.retention import BarStore
from candlemill.upkeep.running_report import IncrementalReport, iter_monthly_increments

END_OF_FIRST_LOAD = datetime(2022, 6, 1)
RETENTION_CUTOFF = datetime(2022, 6, 22)


def csv_to_parquet_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all deliveries to Parquet partitioned by trade date, and return a daily summary."""
    with FeedReplay.of_data_set(spark, data_dir).deliver() as feed:
        parsed = parse_deliveries(CsvFiles(feed.listing()))
        archived_bars = archive.archive_deliveries(
            parsed, new_workspace_path(spark, "archive"), replace=True
        )
    return archive.summarize_archive(archived_bars)


def report_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the report history into a stored table with one row per instrument and day."""
    return store(
        history.compact(_read_report_history(spark, data_dir)),
        new_workspace_path(spark, "compacted"),
    )


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published measures that a later run restated."""
    return history.find_restatements(_read_report_history(spark, data_dir))


def report_change_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest historical report rows, backfilling percent changes missing after trading gaps."""
    return history.fill_missing_changes(
        history.get_current_rows(_read_report_history(spark, data_dir))
    )


def report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the live feed's report into a table of historical reports, and return each row with its merge action."""
    table = ReportTable(spark, new_workspace_path(spark, "report"))
    table.upsert(
        history.get_current_rows(_read_report_history(spark, data_dir)), "past-reports"
    )
    table.upsert(daily_report(spark, data_dir), "live-report")
    return table.read_with_actions("live-report")


def report_day_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a backfill over the historical reports, overwriting only the date partitions it contains."""
    path = new_workspace_path(spark, "report")
    existing = history.get_current_rows(
        _read_report_history(spark, data_dir)
    ).withColumn("origin", lit("old"))
    backfill = (
        initial_backfill(spark, data_dir)
        .withColumn("origin", lit("new"))
        .toDF(*existing.columns)
    )
    write_partitioned_by_day(existing, path, "trade_date")
    write_partitioned_by_day(
        backfill, path, "trade_date", replace=True, keep_other_days=True
    )
    return read_exports(spark, [path], existing.schema)


def incremental_report_upkeep(
    spark: SparkSession, data_dir: str, first_date: date = FIRST_DATE
) -> DataFrame:
    """Build the daily report incrementally by arrival month, tagging each row with its last increment."""
    report = IncrementalReport(spark, new_workspace_path(spark, "report"))
    for month, bars in iter_monthly_increments(read_live_bars(spark, data_dir)):
        report.add(bars, month.isoformat())
    last_increment = period_start(col("received_at").cast("date"), "month")
    return (
        report.read(first_date)
        .withColumn("last_increment", last_increment)
        .drop("received_at")
    )


def bar_corrections_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = END_OF_FIRST_LOAD
) -> DataFrame:
    """Load the bars received before ``cutoff``, upsert the rest, and return the latest version of each bar."""
    bars = read_live_bars(spark, data_dir)
    table = BarTable(spark, new_workspace_path(spark, "bars"))
    is_before_cutoff = col("received_at") < timestamp_literal(cutoff)
    table.upsert(bars.filter(is_before_cutoff), "first-load")
    table.upsert(bars.filter(~is_before_cutoff), "second-load")
    return table.read()


def bar_retention(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = RETENTION_CUTOFF,
    first_date: date = FIRST_DATE,
) -> DataFrame:
    """Load bars in two batches split at ``cutoff``, expire earlier days after each, and rebuild the report."""
    bars = read_live_bars(spark, data_dir)
    bar_store = BarStore(spark, new_workspace_path(spark, "bars"))
    is_before_cutoff = col("received_at") < timestamp_literal(cutoff)
    for load_id, predicate in (
        ("first-load", is_before_cutoff),
        ("second-load", ~is_before_cutoff),
    ):
        bar_store.add(bars.filter(predicate), load_id)
        bar_store.expire(cutoff.date())
    return bar_store.report(first_date)


def instrument_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective-dated versions of each order book's ISIN and ticker."""
    return instruments.build_order_book_history(read_live_bars(spark, data_dir))


def instrument_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ISINs that identify the same instrument across ISIN and order book changes."""
    return instruments.build_isin_lineages(read_live_bars(spark, data_dir))


def lineage_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily closes and returns that are continuous across ISIN changes."""
    return instruments.compute_lineage_closes(read_live_bars(spark, data_dir))


def _read_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_history")
