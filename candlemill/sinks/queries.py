"""Dataset export queries. Each writes its output and returns the data read back from the files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.defaults import CLOCK
from candlemill.model import DAY_KEY
from candlemill.operators.queries import daily_report
from candlemill.operators.report import report_schema
from candlemill.runtime import new_workspace_path
from candlemill.sinks.files import read_exports, write_as
from candlemill.sinks.reports import ReportSeries, with_row_position
from candlemill.sources.tables import read_live_bars
from candlemill.storage import join_path


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all bars as compressed CSV, overwrite the export with plain CSV, and read it back."""
    return _export_and_overwrite(read_live_bars(spark, data_dir), "csv")


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all bars as Parquet, overwrite the export with the same data, and read it back."""
    return _export_and_overwrite(read_live_bars(spark, data_dir), "parquet")


def stamped_publish(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Publish the daily report to a timestamped path and read it back with its ``run_stamp``."""
    published_df = _publish_daily_report(spark, data_dir, clock).read_all(
        spark, report_schema()
    )
    return published_df.select("run_stamp", *report_schema().names)


def ordered_report(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Publish the daily report and read it back with each row's position across the output files."""
    published_df = _publish_daily_report(spark, data_dir, clock).read(
        spark, report_schema(), clock
    )
    return with_row_position(published_df)


def _export_and_overwrite(df: DataFrame, file_format: str) -> DataFrame:
    output_path = new_workspace_path(df.sparkSession, "export")
    write_as(df, output_path, file_format, compress=True)
    write_as(df, output_path, file_format, replace=True)
    return read_exports(df.sparkSession, [output_path], df.schema, file_format)


def _publish_daily_report(
    spark: SparkSession, data_dir: str, clock: datetime
) -> ReportSeries:
    series = ReportSeries(join_path(new_workspace_path(spark, "reports"), "daily_"))
    series.publish(daily_report(spark, data_dir), clock, order=DAY_KEY)
    return series
