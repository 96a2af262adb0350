"""Compact, audit and repair the report history, where reruns have published some days more than once.

``history`` has the report columns plus ``report_key`` and ``published_at``. Each instrument-day
has at most one row per run, so window partitions over its versions stay small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from candlemill.functions.numbers import null_if_nan, percent_change, round_half_even
from candlemill.model import DAY_KEY, REPORT_COLUMNS
from candlemill.operators.relational import sort_aggregate
from candlemill.operators.series import previous_value

_MEASURES = REPORT_COLUMNS.measures
_PUBLICATION_ORDER = ("published_at", "report_key")


def compact(history: DataFrame) -> DataFrame:
    """Return the latest row per instrument-day, with its ``report_key``, version count and first publication time."""
    latest = max_by(struct(*_MEASURES, "report_key"), struct(*_PUBLICATION_ORDER))
    return sort_aggregate(
        history,
        DAY_KEY,
        latest.alias("latest"),
        count("*").alias("versions"),
        F.min("published_at").alias("first_published_at"),
    ).select(*DAY_KEY, "latest.*", "versions", "first_published_at")


def get_current_rows(history: DataFrame) -> DataFrame:
    """Return the latest row per instrument-day, with only the report columns."""
    return compact(history).select(*DAY_KEY, *_MEASURES)


def find_restatements(history: DataFrame) -> DataFrame:
    """Return one row for each measure that changed from the previous published version."""
    version_window = Window.partitionBy(*DAY_KEY).orderBy(*_PUBLICATION_ORDER)
    previous = col("before")
    differences = [
        when(
            ~col(measure).eqNullSafe(previous[measure]),
            struct(
                lit(measure).alias("measure"),
                previous["report_key"].alias("previous_report_key"),
                previous[measure].cast("double").alias("old_value"),
                col(measure).cast("double").alias("new_value"),
            ),
        )
        for measure in _MEASURES
    ]
    return (
        history.withColumn(
            "before", lag(struct("report_key", *_MEASURES)).over(version_window)
        )
        .filter(previous.isNotNull())
        .select(*DAY_KEY, "report_key", inline(array_compact(array(*differences))))
    )


def fill_missing_changes(report: DataFrame) -> DataFrame:
    """Backfill percent changes that are missing because the previous day was outside the run's lookback.

    Published changes are preserved. Backfilled values can only use the published open prices, which are rounded.
    """
    open_price = col(REPORT_COLUMNS.open_price)
    change_col = REPORT_COLUMNS.change_pct
    published = null_if_nan(col(change_col))
    recomputed = round_half_even(percent_change(open_price, col("previous_open")))
    lag_columns = {
        "previous_date": previous_value("trade_date"),
        "previous_open": previous_value(open_price),
    }
    return report.withColumns(lag_columns).select(
        *DAY_KEY,
        "previous_date",
        open_price,
        coalesce(published, recomputed).alias(change_col),
        (published.isNull() & recomputed.isNotNull()).alias("repaired"),
    )
