"""Reconcile the ledger with the published reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from candlemill.functions.logic import first_matching_label
from candlemill.operators.backlog import build_calendar_spine, get_processed_dates


def audit_ledger(
    ledger: DataFrame, reports: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Assign a ``status`` to every date in the range spanned by the ledger and the reports.

    A date is ``unrecorded`` if it has a report but no ledger entry, and ``pending`` if it has neither.
    A recorded date with no report is ``unpublished`` on a trading day and ``closed`` otherwise.
    A recorded date is ``republished`` if it has multiple reports and ``ok`` if it has exactly one.
    """
    published = reports.groupBy(col("trade_date").alias("source_date")).agg(
        count_distinct("report_key").alias("reports"),
        count_distinct("isin").alias("instruments"),
    )
    recorded = get_processed_dates(ledger).select(
        "source_date", col("entries").alias("ledger_entries")
    )
    known_dates = recorded.select("source_date").union(reports.select("trade_date"))
    date_spine = build_calendar_spine(
        known_dates.agg(
            F.min("source_date").alias("first_date"),
            F.max("source_date").alias("last_date"),
        )
    )

    count_columns = ["ledger_entries", "reports", "instruments"]
    has_no_entry = col("ledger_entries") == 0
    has_no_report = col("reports") == 0
    status = first_matching_label(
        {
            "unrecorded": has_no_entry & ~has_no_report,
            "pending": has_no_entry,
            "unpublished": has_no_report & col("is_trading_day"),
            "closed": has_no_report,
            "republished": col("reports") > 1,
        },
        otherwise="ok",
    )
    return (
        date_spine.join(recorded, "source_date", "left")
        .join(published, "source_date", "left")
        .join(calendar, col("source_date") == col("calendar_date"), "left")
        .fillna(0, count_columns)
        .select("source_date", *count_columns, status.alias("status"))
    )
