"""What the queries of this package return, in DuckDB's SQL. The tests compare the two."""

from candlemill.model import PRICE_COLUMNS, REPORT_COLUMNS
from candlemill.operators.sql import (
    INSTRUMENT_WINDOW,
    DAILY_REPORT,
    IS_COMPLETE,
    USABLE_BARS,
    round_to_cents,
    percent_change,
    nan_to_null,
)
from candlemill.plans.sql import INITIAL_BACKFILL
from candlemill.sources.sql import PARSED_LINES

_MEASURES = ", ".join(REPORT_COLUMNS.measures)

CSV_TO_PARQUET_ARCHIVE = f"""
SELECT trade_date AS "Date", count(*) AS bars, count(DISTINCT object_key) AS source_files,
       count(DISTINCT isin) AS instruments, sum(traded_volume)::BIGINT AS volume,
       min(min_price) AS low_price, max(max_price) AS high_price
FROM ({PARSED_LINES}) WHERE reason IS NULL GROUP BY ALL"""

REPORT_COMPACTION = f"""
SELECT isin, trade_date, {_MEASURES}, report_key,
       count(*) OVER same_day AS versions, min(published_at) OVER same_day AS first_published_at
FROM report_history
WINDOW same_day AS (PARTITION BY isin, trade_date)
QUALIFY row_number() OVER (same_day ORDER BY published_at DESC, report_key DESC) = 1"""

_CURRENT_ROWS = f"SELECT isin, trade_date, {_MEASURES} FROM ({REPORT_COMPACTION})"

REPORT_RESTATEMENTS = " UNION ALL ".join(
    f"""(
    SELECT isin, trade_date, report_key, '{measure}' AS measure,
           lag(report_key) OVER runs AS previous_report_key,
           (lag({measure}) OVER runs)::DOUBLE AS old_value, {measure}::DOUBLE AS new_value
    FROM report_history
    WINDOW runs AS (PARTITION BY isin, trade_date ORDER BY published_at, report_key)
    QUALIFY previous_report_key IS NOT NULL AND lag({measure}) OVER runs IS DISTINCT FROM {measure})"""
    for measure in REPORT_COLUMNS.measures
)

REPORT_CHANGE_REPAIR = f"""
WITH lagged AS (
    SELECT *, {nan_to_null("change_prev_closing_pct")} AS published,
           lag(trade_date) OVER ({INSTRUMENT_WINDOW}) AS previous_date,
           lag(opening_price_eur) OVER ({INSTRUMENT_WINDOW}) AS previous_open
    FROM ({_CURRENT_ROWS}))
SELECT isin, trade_date, previous_date, opening_price_eur,
       coalesce(published, {round_to_cents("recomputed")}) AS change_prev_closing_pct,
       published IS NULL AND recomputed IS NOT NULL AS repaired
FROM (SELECT *, {percent_change("opening_price_eur", "previous_open")} AS recomputed FROM lagged)"""

REPORT_UPSERT = f"""
WITH past AS ({_CURRENT_ROWS}), fresh AS ({DAILY_REPORT})
SELECT *, 'inserted' AS merge_action FROM fresh ANTI JOIN past USING (isin, trade_date)
UNION ALL SELECT *, 'replaced' FROM fresh SEMI JOIN past USING (isin, trade_date)
UNION ALL SELECT *, 'kept' FROM past ANTI JOIN fresh USING (isin, trade_date)"""

REPORT_DAY_OVERWRITE = f"""
WITH past AS ({_CURRENT_ROWS}), fresh AS ({INITIAL_BACKFILL})
SELECT *, 'old' AS origin FROM past WHERE trade_date NOT IN (SELECT "Date" FROM fresh)
UNION ALL SELECT *, 'new' FROM fresh"""

INCREMENTAL_REPORT_UPKEEP = f"""
SELECT * FROM ({DAILY_REPORT}) JOIN (
    SELECT isin, trade_date, date_trunc('month', max(received_at))::DATE AS last_increment
    FROM minute_bars WHERE {IS_COMPLETE} GROUP BY ALL) USING (isin, trade_date)"""

_PRICES_WITHOUT_NAN = ", ".join(
    f"{nan_to_null(name)} AS {name}" for name in PRICE_COLUMNS
)

BAR_CORRECTIONS_MERGE = f"""
SELECT *, count(*) OVER same_bar AS versions
FROM (SELECT security_id, trade_date, bar_time, isin, {_PRICES_WITHOUT_NAN}, traded_volume, received_at
      FROM minute_bars
      WHERE security_id IS NOT NULL AND trade_date IS NOT NULL AND bar_time IS NOT NULL)
WINDOW same_bar AS (PARTITION BY security_id, trade_date, bar_time)
QUALIFY row_number() OVER (
    same_bar ORDER BY received_at DESC, traded_volume DESC NULLS LAST, end_price DESC NULLS LAST,
    start_price DESC NULLS LAST, min_price DESC NULLS LAST, max_price DESC NULLS LAST,
    isin DESC NULLS LAST) = 1"""

INSTRUMENT_HISTORY = """
WITH identities AS (
    SELECT security_id, trade_date, isin, mnemonic
    FROM (SELECT security_id, trade_date, isin, mnemonic, count(*) AS bars FROM minute_bars GROUP BY ALL)
    WHERE security_id IS NOT NULL AND trade_date IS NOT NULL AND isin || mnemonic IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY security_id, trade_date ORDER BY bars DESC, isin, mnemonic) = 1),
first_days AS (
    SELECT *, row_number() OVER book AS day_no, count(*) OVER (PARTITION BY security_id) AS day_count
    FROM identities WINDOW book AS (PARTITION BY security_id ORDER BY trade_date)
    QUALIFY [isin, mnemonic] IS DISTINCT FROM lag([isin, mnemonic]) OVER book)
SELECT security_id, (row_number() OVER changes)::INTEGER AS version_no, isin, mnemonic,
       trade_date AS valid_from, lead(trade_date) OVER changes AS valid_to,
       coalesce(lead(day_no) OVER changes, day_count + 1) - day_no AS days_traded
FROM first_days WINDOW changes AS (PARTITION BY security_id ORDER BY trade_date)"""

INSTRUMENT_LINEAGE = """
WITH RECURSIVE listings AS (SELECT DISTINCT isin, security_id FROM minute_bars WHERE isin IS NOT NULL),
reach(isin, other) AS (
    SELECT isin, isin FROM listings
    UNION
    SELECT reach.isin, far.isin
    FROM reach JOIN listings AS near ON near.isin = reach.other
               JOIN listings AS far ON far.security_id = near.security_id),
members AS (SELECT isin, min(other) AS lineage_id FROM reach GROUP BY isin)
SELECT isin, lineage_id, lineage_isins, lineage_books
FROM members JOIN (
    SELECT lineage_id, count(DISTINCT isin) AS lineage_isins,
           count(DISTINCT security_id) AS lineage_books
    FROM members JOIN listings USING (isin) GROUP BY lineage_id) USING (lineage_id)"""

LINEAGE_CLOSES = f"""
SELECT *, close_price / lag(close_price) OVER (PARTITION BY lineage_id ORDER BY trade_date) - 1
          AS daily_return
FROM (SELECT lineage_id, trade_date, last(isin ORDER BY moment, end_price, isin) AS isin,
             last(end_price ORDER BY moment, end_price) AS close_price,
             sum(traded_volume)::BIGINT AS volume
      FROM ({USABLE_BARS}) JOIN ({INSTRUMENT_LINEAGE}) USING (isin) GROUP BY lineage_id, trade_date)"""

BAR_RETENTION = f"""
SELECT * FROM ({DAILY_REPORT}) JOIN (
    SELECT isin, trade_date, count(*) FILTER (trade_date < DATE '2022-06-22') AS expired_bars,
           count(*) FILTER (trade_date >= DATE '2022-06-22') AS kept_bars
    FROM minute_bars WHERE {IS_COMPLETE} GROUP BY ALL) USING (isin, trade_date)"""
