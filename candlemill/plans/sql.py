"""What the queries of this package return, in DuckDB's SQL. The tests compare the two."""

from itertools import pairwise

from candlemill.operators.sql import (
    INSTRUMENT_WINDOW,
    DAILY_REPORT,
    IS_COMPLETE,
    RECORDED_DAYS,
    date_series,
    build_report_sql,
)
from candlemill.sources.sql import (
    READABLE_DATED_LINES,
    FILES_WITH_LINE_COUNTS,
    missing_to_null,
)

COMPLETE_FILE_BARS = f"SELECT * FROM ({READABLE_DATED_LINES}) WHERE {IS_COMPLETE}"

_FIRST_DATE = "DATE '2022-04-04'"
_TODAY = "DATE '2022-05-07'"
_PUBLISHED_NAMES = 'isin AS "ISIN", trade_date AS "Date", * EXCLUDE (isin, trade_date)'


def _build_run_sql(
    first_date: str, today: str = _TODAY, visible: str = "true", lookback: int = 1
) -> str:
    scanned = f"{COMPLETE_FILE_BARS} AND {visible} AND key_date BETWEEN {first_date} - {lookback} AND {today}"
    return f"SELECT {_PUBLISHED_NAMES} FROM ({build_report_sql(scanned, first_date)})"


def _build_scheduled_run_sql(
    first_date: str, clock: str, lookback: int = 1, lag: int = 0
) -> str:
    report = _build_run_sql(
        f"DATE '{first_date}'",
        f"DATE '{clock[:10]}' - {lag}",
        f"last_modified <= '{clock}'",
        lookback,
    )
    return f"SELECT strftime(TIMESTAMP '{clock}', '%Y%m%d_%H%M%S') AS run_stamp, * FROM ({report})"


_GAPS = f"""
SELECT source_date FROM (SELECT {date_series(_FIRST_DATE, _TODAY)} AS source_date)
ANTI JOIN ({RECORDED_DAYS}) USING (source_date)"""

_FIRST_GAP = f"(SELECT min(source_date) FROM ({_GAPS}))"

INCREMENTAL_RUN = _build_run_sql(_FIRST_GAP)

INITIAL_BACKFILL = _build_run_sql(_FIRST_DATE)

CAUGHT_UP_RERUN = f"""
WITH runs AS (
    SELECT 1 AS run_no, {_FIRST_GAP} AS first_report_date, {_TODAY} AS today,
           (SELECT count(*) FROM ({INCREMENTAL_RUN})) AS report_rows
    UNION ALL SELECT 2, NULL, {_TODAY}, 0
    UNION ALL SELECT 3, {_TODAY} + 1, {_TODAY} + 1,
           (SELECT count(*) FROM ({_build_run_sql(f"{_TODAY} + 1", f"{_TODAY} + 1")})))
SELECT run_no, first_report_date,
       coalesce(today - first_report_date + 2, 0) AS dates_scanned,
       coalesce(today - first_report_date + 1, 0) AS dates_recorded, report_rows,
       count(*) FILTER (report_rows > 0) OVER (ORDER BY run_no) AS reports_total,
       (sum(dates_recorded) OVER (ORDER BY run_no))::BIGINT
           + (SELECT count(*) FROM run_ledger) AS ledger_rows
FROM runs"""

SCHEDULED_RUNS = " UNION ALL ".join(
    [
        _build_scheduled_run_sql("2022-04-04", "2022-04-06 12:30:00"),
        _build_scheduled_run_sql("2022-04-07", "2022-04-10 18:00:00"),
        _build_scheduled_run_sql("2022-04-11", "2022-04-19 18:00:00"),
        _build_scheduled_run_sql("2022-04-20", "2022-05-07 18:00:00"),
    ]
)

LONG_LOOKBACK_RUNS = " UNION ALL ".join(
    _build_scheduled_run_sql(
        f"2022-{first}", f"2022-{monday} 06:00:00", lookback=4, lag=1
    )
    for first, monday in pairwise(
        ["04-04", "04-11", "04-18", "04-25", "05-02", "05-09"]
    )
)

# No file of the data sets names either of the two misspelt columns.
SOURCE_COLUMN_GUARD = f"""
WITH scanned AS (FROM ({FILES_WITH_LINE_COUNTS}) WHERE key_date BETWEEN {_FIRST_GAP} - 1 AND {_TODAY}),
attempts AS (
    SELECT *, NOT EXISTS (FROM ({READABLE_DATED_LINES}) SEMI JOIN scanned USING (object_key))
           OR EXISTS (FROM scanned WHERE list_contains(string_split(header_line, ','), extra_column)) AS completes
    FROM (VALUES (1, 'Mnemonik'), (2, 'currency'), (3, 'TradingPhase')) AS given(turn, extra_column)),
report AS (
    SELECT (SELECT min(turn) FROM attempts WHERE completes) AS turn, count(*) AS row_count,
           sum(daily_traded_volume)::BIGINT AS volume, {_TODAY} - {_FIRST_GAP} + 1 AS day_count
    FROM ({_build_run_sql(_FIRST_GAP, visible="trading_phase IS NOT NULL")}))
SELECT extra_column, if(completes OR turn > (SELECT turn FROM report), 'completed', 'rejected') AS outcome,
       coalesce(row_count, 0) AS report_rows, coalesce(volume, 0) AS report_volume,
       coalesce(day_count, 0) AS dates_recorded
FROM attempts LEFT JOIN report USING (turn)"""

LATE_FILE_REPROCESS = f"""
WITH bars AS ({COMPLETE_FILE_BARS}),
late_days AS (
    SELECT DISTINCT isin, trade_date, true AS late
    FROM bars JOIN ({RECORDED_DAYS}) ON key_date = source_date AND last_modified > last_processed),
explained AS (
    SELECT * EXCLUDE (late),
           CASE WHEN late THEN 'late_bars' WHEN lag(late) OVER ({INSTRUMENT_WINDOW}) THEN 'follows' END AS reason
    FROM ({build_report_sql("FROM bars", "DATE '-infinity'")}) LEFT JOIN late_days USING (isin, trade_date))
SELECT {_PUBLISHED_NAMES} FROM explained WHERE reason IS NOT NULL"""

_START_PRICE_BARS = f"""
SELECT * FROM (SELECT * REPLACE (start_price AS end_price, '' AS mnemonic) FROM minute_bars)
WHERE {IS_COMPLETE}"""

CONFIGURED_REPORT = f"""
SELECT * FROM ({build_report_sql(_START_PRICE_BARS)}) AS report(
    instrument, report_date, first_price, last_price, low_price, high_price, volume, change_pct)"""

PUBLISH_AND_RECORD = f"""
WITH ledger AS (
    SELECT {missing_to_null("source_date")} AS source_date,
           {missing_to_null("datetime_of_processing")} AS datetime_of_processing FROM run_ledger
    UNION ALL
    SELECT {date_series(_FIRST_DATE, "DATE '2022-07-31'")}::VARCHAR, '2022-07-31 18:00:00'),
published AS (
    SELECT trade_date::VARCHAR AS source_date, count(*) AS row_count FROM ({DAILY_REPORT}) GROUP BY ALL)
SELECT ledger.*, coalesce(row_count, 0) AS report_rows
FROM ledger LEFT JOIN published USING (source_date)"""

LEDGER_READ = RECORDED_DAYS

MISSING_DATES = f"""
SELECT source_date, count(file_id) AS files, coalesce(sum(data_lines), 0)::BIGINT AS data_lines,
       source_date = {_FIRST_GAP} AS is_first
FROM ({_GAPS}) LEFT JOIN ({FILES_WITH_LINE_COUNTS}) ON key_date = source_date
GROUP BY source_date"""
