"""Incremental report job: plan from the ledger, extract, build and publish the report, update the ledger.

The ledger is updated last. A run that fails before that step leaves it unchanged, and the next run
reprocesses the same dates, with the same or a later run time. Run only one job per ledger at a time.
"""

import logging
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlemill.errors import ConfigError, MissingColumnError
from candlemill.model import DEFAULT_HEADER
from candlemill.operators.backlog import (
    date_range,
    get_dates_to_record,
    get_pending_window,
)
from candlemill.operators.report import format_report, report_schema, with_change
from candlemill.plans.config import ConfigFile, JobConfig, load_job_config
from candlemill.plans.extract import extracted
from candlemill.plans.ledger import Ledger
from candlemill.runtime import create_local_df
from candlemill.sinks.reports import ReportSeries
from candlemill.sources.csv_files import CsvFiles
from candlemill.sources.deliveries import get_readable_bars, parse_deliveries
from candlemill.sources.listing import list_files_for_days
from candlemill.storage import Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """Summary of a run. The defaults describe a run with no pending dates."""

    first_report_date: date | None = None
    dates_scanned: int = 0
    dates_recorded: int = 0
    report_rows: int = 0
    quarantine_rows: int = 0


def publish_then_record(
    report: DataFrame,
    series: ReportSeries,
    dates_df: DataFrame,
    ledger: Ledger,
    run_time: datetime,
) -> int:
    """Publish ``report`` sorted by instrument and date, record ``dates_df``, and return the published row count.

    The ledger is validated before anything is written. The dates are recorded even if the report is
    empty, but not if publishing fails.
    """
    ledger.check()
    report_rows = series.publish(report, run_time, order=report.columns[:2])
    ledger.record(dates_df, run_time)
    return report_rows


class ReportJob:
    """Report job for a single configuration. Holds no in-memory state between runs."""

    def __init__(self, spark: SparkSession, config: JobConfig) -> None:
        self.spark = spark
        self.config = config
        self.ledger = Ledger(spark, config.ledger)

    @classmethod
    def from_file(
        cls, spark: SparkSession, config_file: ConfigFile, base_dir: str | None = None
    ) -> "ReportJob":
        """Create a job from a configuration file, resolving relative paths against ``base_dir``."""
        return cls(spark, load_job_config(config_file, base_dir))

    @property
    def schema(self) -> StructType:
        """The schema of this job's reports."""
        return report_schema(self.config.report.names)

    def plan(self, run_time: datetime, through: date | None = None) -> DataFrame:
        """Return the dates a run with these arguments would scan, or no rows if nothing is pending."""
        last_date = through or run_time.date() - timedelta(days=self.config.lag_days)
        configured_dates = date_range(
            self.spark, self.config.report.first_date, last_date
        )
        return get_pending_window(
            configured_dates, self.ledger.read(), self.config.lookback_days
        )

    def list_deliveries(self, days: list[date] | None = None) -> DataFrame:
        """List the source files for ``days``, or for all days by default.

        Raises ``ConfigError`` if the source folder is missing, since a mistyped path would otherwise
        cause every day to be recorded as processed.
        """
        if not Folder(self.spark, self.config.deliveries).exists():
            raise ConfigError(
                f"the source folder {self.config.deliveries} does not exist"
            )
        return list_files_for_days(self.spark, self.config.deliveries, days)

    def parse(self, listing: DataFrame) -> DataFrame:
        """Parse the lines of the listed files.

        A required source column found in neither the files nor the default header is treated as a typo.
        It raises ``MissingColumnError`` if any bar is readable, since every bar would be dropped as incomplete.
        """
        files = CsvFiles(listing, self.config.dialect)
        source = self.config.report.source
        parsed = parse_deliveries(files, source)
        unknown_columns = sorted(
            set(source.required) - files.names - set(DEFAULT_HEADER)
        )
        if unknown_columns and not get_readable_bars(parsed).isEmpty():
            raise MissingColumnError(
                f"no scanned file has the source columns {unknown_columns}"
            )
        return parsed

    def run(self, run_time: datetime, through: date | None = None) -> RunResult:
        """Report and record all pending dates up to ``through`` (default: ``lag_days`` before ``run_time``).

        Late-arriving files do not reopen a recorded date. To avoid finalizing a day that is still
        trading, set ``lag_days`` to 1, or follow up with ``reprocess_late_files``.
        """
        plan_df = self.plan(run_time, through)
        days = plan_df.collect()
        if not days:
            log.info("caught up, nothing to do")
            return RunResult()

        first_date = days[0].first_report_date
        listing = self.list_deliveries([day.source_date for day in days])
        log.info("reporting from %s: %d days to scan", first_date, len(days))
        dates_to_record = get_dates_to_record(
            create_local_df(self.spark, days, plan_df.schema)
        )
        settings = self.config.report
        with extracted(self.parse(listing), settings.source) as extract:
            quarantine_rows = self.config.quarantine.publish(
                extract.malformed, run_time
            )
            report = format_report(
                with_change(extract.days, settings.change_basis),
                first_date,
                settings.names,
            )
            report_rows = publish_then_record(
                report, settings.series, dates_to_record, self.ledger, run_time
            )

        recorded_count = sum(not day.is_lookback for day in days)
        result = RunResult(
            first_date, len(days), recorded_count, report_rows, quarantine_rows
        )
        log.info("finished: %s", result)
        return result

    def published_report(self, run_time: datetime) -> DataFrame:
        """Read the report published by the run at ``run_time``. Returns no rows if there is none."""
        return self.config.report.series.read(self.spark, self.schema, run_time)

    def current_report(self, with_stamp: bool = False) -> DataFrame:
        """Read the latest row per instrument and date across complete reports, optionally with ``run_stamp``."""
        report = self.config.report
        return report.series.read_current(
            self.spark, self.schema, report.names.key, with_stamp
        )
