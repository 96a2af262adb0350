"""Date and time expressions. Timestamps use ``timestamp_ntz``, so the session time zone has no effect."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat_ws,
    expr,
    floor,
    inline,
    lit,
    lpad,
    struct,
    substring,
    substring_index,
    trim,
    trunc,
    when,
)

from candlemill.functions.text import matches

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"


def parse_date(text: Column) -> Column:
    """Parse ``text`` strictly as ``yyyy-MM-dd``, returning null if invalid."""
    return when(matches(text, _DATE_PATTERN), text.try_cast("date"))


def parse_date_prefix(key: Column) -> Column:
    """Parse the date prefix of a file key, returning null if it is not a valid date."""
    return parse_date(substring(key, 1, len("yyyy-MM-dd")))


def parse_timestamp(text: Column) -> Column:
    """Trim spaces and parse ``yyyy-MM-dd HH:mm:ss`` or a date (as midnight), returning null if invalid."""
    trimmed = trim(text)
    well_formed = matches(trimmed, f"{_DATE_PATTERN}(?: {_TIME_PATTERN}:[0-5][0-9])?")
    return when(well_formed, trimmed.try_cast("timestamp_ntz"))


def format_date(day: Column) -> Column:
    """Format ``day`` as ``yyyy-MM-dd``."""
    return day.cast("date").cast("string")


def format_timestamp(moment: Column) -> Column:
    """Format ``moment`` as ``yyyy-MM-dd HH:mm:ss``. Avoids ``date_format``, which applies the session time zone."""
    return substring_index(moment.cast("string"), ".", 1)


def timestamp_literal(moment: datetime) -> Column:
    """Return ``moment`` as a ``timestamp_ntz`` literal. A plain ``lit`` would apply the system time zone."""
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def is_clock_time(text: Column) -> Column:
    """Check whether ``text`` is an ``HH:MM`` time from ``00:00`` to ``23:59``."""
    return matches(text, _TIME_PATTERN)


def hour_of_day(clock: Column) -> Column:
    """Extract the hour from an ``HH:MM`` string."""
    return substring(clock, 1, 2).try_cast("int")


def minute_of_day(clock: Column) -> Column:
    """Convert an ``HH:MM`` string to minutes since midnight."""
    return hour_of_day(clock) * 60 + substring(clock, 4, 2).try_cast("int")


def format_clock_time(minute: Column) -> Column:
    """Format minutes since midnight as ``HH:MM``."""
    parts = (floor(minute / 60), minute % 60)
    return concat_ws(":", *(lpad(part.cast("string"), 2, "0") for part in parts))


def bucket_start(minute: Column, width: int) -> Column:
    """Round ``minute`` down to the start of its ``width``-minute bucket, aligned to midnight."""
    return minute - minute % width


def minutes(count: Column | int) -> Column:
    """Return an interval of ``count`` minutes."""
    return expr("INTERVAL 1 MINUTE") * count


def timestamp_at_minute(day: Column, minute: Column) -> Column:
    """Return the timestamp ``minute`` minutes after midnight on ``day``."""
    return day.cast("timestamp_ntz") + minutes(minute)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, rounded down."""
    return floor((end - start).cast("decimal(18,6)")).cast("bigint")


def period_start(day: Column, period: str) -> Column:
    """Truncate a date to the start of its ``day``, ``week`` (Monday) or ``month``."""
    return day if period == "day" else trunc(day, period)


def explode_periods(day: Column, periods: tuple[str, ...]) -> Column:
    """Explode ``day`` into one (``period_type``, ``period_start``) row per period type."""
    structs = (
        struct(
            lit(period).alias("period_type"),
            period_start(day, period).alias("period_start"),
        )
        for period in periods
    )
    return inline(array(*structs))
