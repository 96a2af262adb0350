"""Republish report rows affected by files that arrived after their date was marked as processed."""

import logging
import posixpath
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col
from pyspark.sql.types import StringType, StructType

from candlemill.functions.dates import parse_date_prefix
from candlemill.functions.logic import first_matching_label
from candlemill.operators.backlog import get_processed_dates
from candlemill.operators.relational import select_columns
from candlemill.operators.report import format_report, with_change
from candlemill.operators.series import previous_value
from candlemill.plans.config import ReportConfig
from candlemill.plans.extract import extracted
from candlemill.plans.report_job import ReportJob, publish_then_record
from candlemill.runtime import materialize, create_local_df
from candlemill.sinks.reports import ReportSeries

log = logging.getLogger(__name__)


def find_late_files(inventory: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the ``object_key`` and ``source_date`` of files modified after their date was last processed."""
    files_df = inventory.withColumn("source_date", parse_date_prefix(col("object_key")))
    return (
        files_df.join(get_processed_dates(ledger_df), "source_date")
        .filter(col("last_modified") > col("last_processed"))
        .select("object_key", "source_date")
    )


def find_affected_rows(daily_df: DataFrame, config: ReportConfig) -> DataFrame:
    """Return the report rows that depend on a day flagged ``is_late``, each with a ``reason``.

    The reason is ``late_bars`` for the day itself, and ``follows`` for the instrument's next available
    day, whose percent change uses the late day as its baseline.
    """
    reason = first_matching_label(
        {"late_bars": col("is_late"), "follows": previous_value("is_late")}
    )
    labeled_df = with_change(daily_df, config.change_basis).withColumn("reason", reason)
    return format_report(
        labeled_df.filter(col("reason").isNotNull()),
        names=config.names,
        keep=["reason"],
    )


def get_reason_series(report_series: ReportSeries) -> ReportSeries:
    """Return a separate output series for reprocessing reasons, so all reports keep the same schema."""
    parent, name_prefix = posixpath.split(report_series.prefix)
    return replace(
        report_series,
        prefix=posixpath.join(parent, "reasons", name_prefix),
        file_format="parquet",
    )


def reprocess_late_files(
    job: ReportJob, run_time: datetime, inventory: DataFrame | None = None
) -> DataFrame:
    """Publish affected rows as a new report, record the late files' dates again, and return the rows with reasons.

    Arrival times come from ``inventory`` (``object_key``, ``last_modified``), falling back to the source
    directory. If any file is late, all dates are scanned, because a bar may be in another date's file.
    """
    spark, config = job.spark, job.config.report
    reason_series = get_reason_series(config.series)
    key_cols = list(config.names.key)
    schema = job.schema.add("reason", StringType())
    listing_df = materialize(job.list_deliveries())
    # Materialize now: recomputing after the ledger append would give a different result.
    late_files_df = materialize(
        find_late_files(
            listing_df if inventory is None else inventory, job.ledger.read()
        )
    )
    if late_files_df.isEmpty():
        log.info("no late files")
        return create_local_df(spark, [], schema)

    lines_df = job.parse(listing_df).join(late_files_df, "object_key", "left")
    is_late = bool_or(col("source_date").isNotNull()).alias("is_late")
    with extracted(lines_df, config.source, is_late) as extract:
        job.config.quarantine.publish(
            extract.malformed.join(late_files_df, "object_key", "left_semi"), run_time
        )
        affected_df = find_affected_rows(extract.days, config)
        reason_series.publish(
            select_columns(affected_df, [*key_cols, "reason"]), run_time
        )
        report_df = affected_df.drop("reason")
        publish_then_record(
            report_df,
            config.series,
            late_files_df.select("source_date").distinct(),
            job.ledger,
            run_time,
        )
    reasons_df = reason_series.read(
        spark, StructType([schema[name] for name in [*key_cols, "reason"]]), run_time
    )
    return job.published_report(run_time).join(reasons_df, key_cols)
