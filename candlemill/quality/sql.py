"""What the queries of this package return, in DuckDB's SQL. The tests compare the two."""

from candlemill.model import DELIVERY_COLUMNS, DEFAULT_HEADER
from candlemill.operators.sql import (
    ARRIVAL_DELAY,
    DAILY_CANDLES,
    HAS_PRICES,
    IS_COMPLETE,
    RECORDED_DAYS,
    USABLE_BARS,
    VALID_TIME,
    candle_aggregates,
    date_series,
    build_report_sql,
)
from candlemill.plans.sql import COMPLETE_FILE_BARS
from candlemill.sources.sql import FILES_WITH_LINE_COUNTS, PARSED_LINES

MALFORMED_LINE_QUARANTINE = f"""
SELECT object_key, line_text, reason FROM ({PARSED_LINES}) WHERE reason IS NOT NULL"""

_VALIDATED_BARS = f"""
SELECT *, list_distinct(
        CASE WHEN NOT {IS_COMPLETE} THEN ['incomplete'] ELSE [
            if(regexp_full_match(isin, '[A-Z]{{2}}[A-Z0-9]{{9}}[0-9]'), NULL, 'bad_isin'),
            if({VALID_TIME}, NULL, 'bad_time'),
            if(least(start_price, end_price, min_price, max_price) <= 0
               OR isinf(greatest(start_price, end_price, min_price, max_price)), 'bad_price', NULL),
            if(least(start_price, end_price) < min_price
               OR greatest(start_price, end_price) > max_price, 'bad_range', NULL),
            if(traded_volume < 0, 'negative_volume', NULL),
            if(is_trading_day, NULL, 'closed_day'),
            if(is_trading_day AND {VALID_TIME}
               AND (bar_time < session_open OR bar_time > session_close), 'outside_session', NULL)]
        END) AS violations
FROM minute_bars LEFT JOIN market_calendar ON calendar_date = trade_date"""

BAR_VALIDATION = f"""
SELECT isin, security_id, trade_date, bar_time, received_at, unnest(violations) AS violation
FROM ({_VALIDATED_BARS})"""

CLEAN_DAILY_REPORT = build_report_sql(f"""
SELECT * FROM (
    SELECT * FROM ({_VALIDATED_BARS})
    QUALIFY row_number() OVER (
        PARTITION BY security_id, if(security_id IS NULL, isin, NULL), trade_date, bar_time
        ORDER BY received_at DESC, traded_volume DESC, start_price DESC, end_price DESC,
                 min_price DESC, max_price DESC, isin DESC, mnemonic DESC) = 1)
WHERE len(violations) = 0
QUALIFY end_price / quantile_disc(end_price, 0.5) OVER (PARTITION BY isin, trade_date)
        BETWEEN 0.8 AND 1.25
     OR count(*) OVER (PARTITION BY isin, trade_date) < 3""")

INCOMPLETE_BAR_AUDIT = f"""
SELECT trade_date, count(*) AS bars, count(*) FILTER (NOT {IS_COMPLETE}) AS dropped_bars,
       count(*) - count(isin) AS no_isin, count(*) - count(mnemonic) AS no_mnemonic,
       count(*) - count(bar_time) AS no_time, count(*) FILTER (NOT {HAS_PRICES}) AS no_price,
       count(*) - count(traded_volume) AS no_volume,
       coalesce(sum(traded_volume) FILTER (NOT {IS_COMPLETE}), 0)::BIGINT AS dropped_volume,
       count(DISTINCT isin) - count(DISTINCT isin) FILTER ({IS_COMPLETE}) AS lost_instruments
FROM minute_bars GROUP BY trade_date"""

REPEATED_BAR_IMPACT = f"""
SELECT isin, trade_date, count(*) AS bars, count(*) FILTER (place > 1) AS surplus_bars,
       sum(traded_volume)::BIGINT AS reported_volume,
       (sum(traded_volume) FILTER (place = 1))::BIGINT AS clean_volume
FROM (SELECT *, row_number() OVER (PARTITION BY isin, security_id, trade_date, bar_time
                                   ORDER BY received_at DESC, traded_volume DESC) AS place
      FROM minute_bars WHERE {IS_COMPLETE})
GROUP BY isin, trade_date HAVING surplus_bars > 0"""

ARRIVAL_DELAY_PROFILE = f"""
SELECT trade_date, count(*) AS bars, count(*) FILTER (delay > 600) AS late_bars,
       count(*) FILTER (received_at::DATE > trade_date) AS next_day_bars,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_s,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_s,
       max(delay) AS max_delay_s
FROM (SELECT *, {ARRIVAL_DELAY} AS delay FROM minute_bars) WHERE delay IS NOT NULL
GROUP BY trade_date"""

BAD_TICK_DETECTION = f"""
WITH bars AS ({USABLE_BARS})
SELECT isin, trade_date, bar_time, end_price, median_price, end_price / median_price AS price_ratio
FROM bars JOIN (
    SELECT isin, trade_date, list(end_price ORDER BY end_price)[(count(*) + 1) // 2] AS median_price
    FROM bars GROUP BY isin, trade_date HAVING count(*) >= 3) USING (isin, trade_date)
WHERE price_ratio NOT BETWEEN 0.8 AND 1.25"""

FEED_RECONCILIATION = f"""
WITH live AS ({DAILY_CANDLES}),
files AS (SELECT isin, trade_date, {candle_aggregates()} FROM ({COMPLETE_FILE_BARS}) GROUP BY ALL)
SELECT isin, trade_date, files.close_price AS file_close, live.close_price AS live_close,
       files.volume AS file_volume, live.volume AS live_volume,
       CASE WHEN live_close IS NULL THEN 'only_files' WHEN file_close IS NULL THEN 'only_live'
            WHEN file_close <> live_close AND abs(file_close - live_close) > 0.01 * abs(live_close)
            THEN 'price_break' ELSE 'agree' END AS status
FROM files FULL JOIN live USING (isin, trade_date)
WHERE trade_date IN (SELECT trade_date FROM files INTERSECT SELECT trade_date FROM live)"""

HEADER_DRIFT = f"""
SELECT coalesce(array_to_string(header_names, ','), '') AS column_list, count(*) AS files,
       sum(data_lines)::BIGINT AS data_lines,
       min(last_modified) AS first_seen, max(last_modified) AS last_seen,
       coalesce(array_to_string(list_filter({list(DELIVERY_COLUMNS.required)},
           lambda n: NOT list_contains(header_names, n)), ','), '') AS missing_columns,
       coalesce(array_to_string(list_filter(header_names,
           lambda n: NOT list_contains({list(DEFAULT_HEADER)}, n)), ','), '') AS unknown_columns
FROM (SELECT *, coalesce(string_split(header_line, field_sep), []) AS header_names
      FROM ({FILES_WITH_LINE_COUNTS}))
GROUP BY header_names"""

DELIVERY_COMPLETENESS = f"""
WITH expected AS (
    SELECT calendar_date AS trade_date,
           unnest(generate_series(try_cast(session_open[1:2] AS INTEGER),
                                  try_cast(session_close[1:2] AS INTEGER)))::INTEGER AS file_hour
    FROM market_calendar
    WHERE is_trading_day AND calendar_date BETWEEN DATE '2022-04-04' AND DATE '2022-05-07'
      AND {VALID_TIME.replace("bar_time", "session_open")}
      AND {VALID_TIME.replace("bar_time", "session_close")})
SELECT trade_date, file_hour,
       CASE WHEN file_id IS NULL THEN 'missing'
            WHEN last_modified > trade_date + to_hours(file_hour + 2) THEN 'late'
            WHEN data_lines = 0 THEN 'empty' ELSE 'ok' END AS status,
       coalesce(data_lines, 0) AS data_lines,
       trade_date IN (SELECT source_date FROM ({RECORDED_DAYS})) AS day_recorded
FROM expected LEFT JOIN ({FILES_WITH_LINE_COUNTS})
  ON object_key = printf('%s/%s_BARS_%02d.csv', trade_date::VARCHAR, trade_date::VARCHAR, file_hour)"""

LEDGER_REPORT_AUDIT = f"""
WITH known AS (SELECT source_date FROM ({RECORDED_DAYS}) UNION SELECT trade_date FROM report_history),
counted AS (
    SELECT source_date, coalesce(any_value(entries), 0) AS ledger_entries,
           count(DISTINCT report_key) AS reports, count(DISTINCT isin) AS instruments
    FROM (SELECT {date_series("min(source_date)", "max(source_date)")} AS source_date FROM known)
    LEFT JOIN ({RECORDED_DAYS}) USING (source_date) LEFT JOIN report_history ON trade_date = source_date
    GROUP BY source_date)
SELECT counted.*,
       CASE WHEN ledger_entries = 0 THEN if(reports > 0, 'unrecorded', 'pending')
            WHEN reports = 0 THEN if(is_trading_day, 'unpublished', 'closed')
            ELSE if(reports > 1, 'republished', 'ok') END AS status
FROM counted LEFT JOIN market_calendar ON calendar_date = source_date"""
