"""End-to-end runs of the batch job against a dataset's captured source files and ledger."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from candlemill.defaults import CLOCK, FIRST_DATE, TODAY
from candlemill.errors import MissingColumnError
from candlemill.functions.dates import format_date
from candlemill.functions.numbers import sum_or_zero
from candlemill.operators import backlog
from candlemill.operators.queries import daily_report
from candlemill.plans.config import (
    ConfigFile,
    load_job_config,
    load_report_config,
    get_packaged_config,
)
from candlemill.plans.late_files import reprocess_late_files
from candlemill.plans.ledger import Ledger
from candlemill.plans.report_job import ReportJob, publish_then_record
from candlemill.runtime import create_local_df, new_workspace_path
from candlemill.sinks.reports import ReportSeries
from candlemill.sources.captured_feed import FeedReplay, read_captured_files
from candlemill.sources.tables import read_live_bars, read_table
from candlemill.storage import join_path

DAILY_REPORT_CONFIG = get_packaged_config("daily_report.toml")
START_PRICE_CONFIG = get_packaged_config("start_price_report.toml")

RERUN_TIMES = (CLOCK, datetime(2022, 5, 7, 19), datetime(2022, 5, 8, 18))
SCHEDULE = (
    datetime(2022, 4, 6, 12, 30),
    datetime(2022, 4, 10, 18),
    datetime(2022, 4, 19, 18),
    CLOCK,
)
MONDAY_RUN_TIMES = tuple(
    datetime(2022, 4, 11, 6) + timedelta(weeks=week) for week in range(5)
)
EXTRA_COLUMNS = ("Mnemonik", "currency", "TradingPhase")
END_OF_JULY = datetime(2022, 7, 31, 18)

_RUN_LOG_SCHEMA = """run_no int, first_report_date date, dates_scanned bigint, dates_recorded bigint,
    report_rows bigint, reports_total bigint, ledger_rows bigint"""

_ATTEMPT_LOG_SCHEMA = """extra_column string, outcome string, report_rows bigint, report_volume bigint,
    dates_recorded bigint"""


@contextmanager
def restored_job(spark: SparkSession, data_dir: str) -> Iterator[ReportJob]:
    """Yield the daily report job with the dataset's ledger. All source files are available within the context."""
    with FeedReplay.of_data_set(spark, data_dir) as feed:
        job = _create_job(spark, feed.deliver())
        job.ledger.append(read_table(spark, data_dir, "run_ledger"))
        yield job


def incremental_run(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Run the job from the earliest date missing from the ledger, and return the published report."""
    with restored_job(spark, data_dir) as job:
        job.run(clock)
    return job.published_report(clock)


def initial_backfill(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Run the initial backfill, which creates the ledger, and return the published report."""
    with FeedReplay.of_data_set(spark, data_dir) as feed:
        job = _create_job(spark, feed.deliver())
        job.run(clock)
    return job.published_report(clock)


def caught_up_rerun(
    spark: SparkSession, data_dir: str, clocks: Sequence[datetime] = RERUN_TIMES
) -> DataFrame:
    """Run the job at each time in ``clocks``, and return per-run metrics with report and ledger totals."""
    run_log = []
    with restored_job(spark, data_dir) as job:
        for run_no, run_time in enumerate(clocks, start=1):
            run = job.run(run_time)
            run_metrics = (
                run.first_report_date,
                run.dates_scanned,
                run.dates_recorded,
                run.report_rows,
            )
            output_totals = (
                len(job.config.report.series.complete_runs(spark)),
                job.ledger.read().count(),
            )
            run_log.append((run_no, *run_metrics, *output_totals))
    return create_local_df(spark, run_log, _RUN_LOG_SCHEMA)


def scheduled_runs(
    spark: SparkSession, data_dir: str, clocks: Sequence[datetime] = SCHEDULE
) -> DataFrame:
    """Run the job at each time in ``clocks`` on the files that had arrived by then, and return all reports."""
    return _run_on_schedule(spark, data_dir, clocks)


def long_lookback_runs(
    spark: SparkSession, data_dir: str, clocks: Sequence[datetime] = MONDAY_RUN_TIMES
) -> DataFrame:
    """Run the schedule with a one-day lag and a four-day lookback, so weekends do not cause null price changes."""
    return _run_on_schedule(spark, data_dir, clocks, lookback_days=4, lag_days=1)


def source_column_guard(
    spark: SparkSession,
    data_dir: str,
    extra_columns: Sequence[str] = EXTRA_COLUMNS,
    clock: datetime = CLOCK,
) -> DataFrame:
    """Run the job with each extra column required in turn, and return each attempt's outcome and output deltas."""
    attempts = []
    with restored_job(spark, data_dir) as job:
        report_config = job.config.report

        def get_output_totals() -> tuple[int, int, int]:
            totals = (
                job.published_report(clock)
                .agg(count("*"), sum_or_zero(report_config.names.volume))
                .first()
            )
            return *totals, job.ledger.read().count()

        before = get_output_totals()
        for name in extra_columns:
            source = replace(
                report_config.source, required=(*report_config.source.required, name)
            )
            try:
                ReportJob(
                    spark,
                    replace(job.config, report=replace(report_config, source=source)),
                ).run(clock)
                outcome = "completed"
            except MissingColumnError:
                outcome = "rejected"
            after = get_output_totals()
            attempts.append(
                (
                    name,
                    outcome,
                    *(new - old for new, old in zip(after, before, strict=True)),
                )
            )
            before = after
    return create_local_df(spark, attempts, _ATTEMPT_LOG_SCHEMA)


def late_file_reprocess(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Republish report rows affected by files that arrived after their date was processed."""
    with restored_job(spark, data_dir) as job:
        return reprocess_late_files(
            job, clock, inventory=read_table(spark, data_dir, "feed_files")
        )


def configured_report(
    spark: SparkSession,
    data_dir: str,
    config_file: ConfigFile = START_PRICE_CONFIG,
    clock: datetime = CLOCK,
) -> DataFrame:
    """Publish a report from the live feed using the columns, output names and format in ``config_file``."""
    config = load_report_config(config_file, new_workspace_path(spark, "configured"))
    report_df = config.build(read_live_bars(spark, data_dir))
    config.series.publish(report_df, clock, order=config.names.key)
    return config.series.read(spark, report_df.schema, clock)


def publish_and_record(
    spark: SparkSession,
    data_dir: str,
    first_date: date = FIRST_DATE,
    clock: datetime = END_OF_JULY,
) -> DataFrame:
    """Publish the live feed's report, record its dates, and return the ledger with report row counts per date."""
    ledger = _restore_ledger(spark, data_dir)
    series = ReportSeries(join_path(new_workspace_path(spark, "reports"), "daily_"))
    report_df = daily_report(spark, data_dir, first_date)
    dates_df = backlog.build_calendar_spine(
        backlog.date_range(spark, first_date, clock.date())
    )
    publish_then_record(report_df, series, dates_df, ledger, clock)

    published_df = series.read(spark, report_df.schema, clock)
    grouped_by_date = published_df.groupBy(
        format_date(col("trade_date")).alias("source_date")
    )
    row_counts_df = grouped_by_date.agg(count("*").alias("report_rows"))
    return (
        ledger.read()
        .join(row_counts_df, "source_date", "left")
        .fillna({"report_rows": 0})
    )


def ledger_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date in the ledger with its entry count and first and last processing times."""
    return backlog.get_processed_dates(_restore_ledger(spark, data_dir).read())


def missing_dates(
    spark: SparkSession,
    data_dir: str,
    first_date: date = FIRST_DATE,
    today: date = TODAY,
) -> DataFrame:
    """Return the dates missing from the ledger, with pending file and line counts for each."""
    ranges_df = backlog.date_range(spark, first_date, today)
    return backlog.summarize_backlog(
        ranges_df,
        read_table(spark, data_dir, "run_ledger"),
        read_captured_files(spark, data_dir),
    )


def _run_on_schedule(
    spark: SparkSession, data_dir: str, clocks: Sequence[datetime], **overrides: int
) -> DataFrame:
    with FeedReplay.of_data_set(spark, data_dir) as feed:
        job = _create_job(spark, feed, **overrides)
        for run_time in clocks:
            feed.deliver(until=run_time)
            job.run(run_time)
    return job.config.report.series.read_all(spark, job.schema).select(
        "run_stamp", *job.schema.names
    )


def _create_job(spark: SparkSession, feed: FeedReplay, **overrides: int) -> ReportJob:
    """Create a job from the packaged config that reads ``feed`` and writes to a new workspace."""
    config = load_job_config(DAILY_REPORT_CONFIG, new_workspace_path(spark, "job"))
    return ReportJob(spark, replace(config, deliveries=feed.path, **overrides))


def _restore_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    ledger = Ledger(spark, new_workspace_path(spark, "ledger"))
    ledger.append(read_table(spark, data_dir, "run_ledger"))
    return ledger
