"""What the queries of this package return, in DuckDB's SQL. The tests compare the two."""

from candlemill.operators.sql import (
    ARRIVAL_DELAY,
    DAILY_REPORT,
    IS_COMPLETE,
    USABLE_BARS,
    candle_aggregates,
)
from candlemill.sources.sql import PARSED_LINES

STREAM_FILE_INGEST = f"""
SELECT object_key, count(*) - count(reason) AS bars,
       count(*) FILTER (reason IS NULL AND {IS_COMPLETE}) AS complete_bars,
       count(reason) AS malformed_lines,
       coalesce(sum(traded_volume) FILTER (reason IS NULL), 0)::BIGINT AS volume
FROM ({PARSED_LINES}) WHERE key_date IS NOT NULL GROUP BY object_key"""

STREAM_DAILY_REPORT = DAILY_REPORT

STREAM_BAR_DEDUP = "SELECT DISTINCT * EXCLUDE (received_at) FROM minute_bars"

STREAM_SEALED_CANDLES = f"""
SELECT isin, window_start, {candle_aggregates()}, count(*) AS bars
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, moment) AS window_start FROM ({USABLE_BARS}))
WHERE received_at <= window_start + INTERVAL 25 MINUTE GROUP BY ALL"""

STREAM_LATEST_PRICE = f"""
SELECT isin, trade_date, bar_time, end_price AS last_price,
       (sum(traded_volume) OVER w)::BIGINT AS day_volume,
       min(min_price) OVER w AS day_low, max(max_price) OVER w AS day_high
FROM ({USABLE_BARS}) WINDOW w AS (PARTITION BY isin, trade_date)
QUALIFY row_number() OVER (
    PARTITION BY isin ORDER BY moment DESC, received_at DESC, end_price DESC) = 1"""

STREAM_PRICE_ALERTS = f"""
WITH fresh AS (
    SELECT * FROM ({USABLE_BARS})
    QUALIFY coalesce(moment > max(moment) OVER (
        PARTITION BY isin ORDER BY received_at, moment, end_price DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT isin, trade_date, bar_time, end_price,
       lag(end_price) OVER (PARTITION BY isin ORDER BY moment) AS previous_price,
       end_price / previous_price AS price_ratio
FROM fresh QUALIFY price_ratio NOT BETWEEN 0.95 AND 1.05"""

STREAM_ACTIVITY_SESSIONS = f"""
WITH paused AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY isin ORDER BY moment) AS pause
    FROM ({USABLE_BARS}))
SELECT isin, min(moment) AS session_start, max(moment) AS session_end, count(*) AS bars,
       sum(traded_volume)::BIGINT AS volume
FROM (SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                    OVER (PARTITION BY isin ORDER BY moment) AS session_no
      FROM paused)
GROUP BY isin, session_no"""

STREAM_FEED_THROUGHPUT = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS bars,
       count(*) FILTER (NOT {IS_COMPLETE}) AS incomplete_bars,
       count(*) FILTER (delay > 600) AS late_bars, max(delay) AS max_delay_s
FROM (SELECT *, {ARRIVAL_DELAY} AS delay FROM minute_bars)
GROUP BY hour_start"""
