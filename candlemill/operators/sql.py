"""What the queries of this package return, in DuckDB's SQL. The tests compare the two."""


def round_to_cents(value: str) -> str:
    """SQL that rounds ``value`` to two places, halves of the scaled double going to even."""
    scaled = f"(({value}) * 100)"
    nearest = (
        f"CASE WHEN abs({scaled} - trunc({scaled})) = 0.5 THEN 2 * round({scaled} / 2)"
    )
    return f"({nearest} ELSE round({scaled}) END / 100 + 0.0)"


def nan_to_null(value: str) -> str:
    """SQL that turns NaN into null."""
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def percent_change(current: str, previous: str) -> str:
    """SQL for the percent change from ``previous`` to ``current``."""
    return nan_to_null(f"""
        CASE WHEN {previous} <> 0 THEN ({current} - {previous}) / {previous} * 100
             WHEN {previous} = 0 THEN sign({current}) * 'inf'::DOUBLE END""")


def candle_aggregates(order: str = "bar_time") -> str:
    """SQL for the five figures of a group of bars."""
    return f"""
        first(start_price ORDER BY {order}, start_price) AS open_price,
        last(end_price ORDER BY {order}, end_price) AS close_price,
        min(min_price) AS low_price, max(max_price) AS high_price,
        sum(traded_volume)::BIGINT AS volume"""


def build_report_sql(complete_bars: str, first_date: str = "DATE '2022-04-04'") -> str:
    """SQL for the daily report of a statement that gives complete bars."""
    return f"""
    SELECT isin, trade_date,
           {round_to_cents("open_price")} AS opening_price_eur, {round_to_cents("close_price")} AS closing_price_eur,
           {round_to_cents("low_price")} AS minimum_price_eur, {round_to_cents("high_price")} AS maximum_price_eur,
           volume AS daily_traded_volume, {round_to_cents("change_pct")} AS change_prev_closing_pct
    FROM (SELECT *, {percent_change("open_price", "previous_open")} AS change_pct
          FROM (SELECT *, lag(open_price) OVER ({INSTRUMENT_WINDOW}) AS previous_open
                FROM (SELECT isin, trade_date, {candle_aggregates()} FROM ({complete_bars}) GROUP BY ALL)))
    WHERE trade_date >= {first_date}"""


def date_series(first: str, last: str) -> str:
    """SQL that gives one row per day from ``first`` through ``last``."""
    return f"unnest(generate_series({first}, {last}, INTERVAL 1 DAY))::DATE"


def _parse_ledger_timestamp(column: str) -> str:
    shape = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    value = f"trim({column}, ' ')"
    is_readable = f"regexp_full_match({value}, '{shape}') AND {value} > '0001'"
    return f"CASE WHEN {is_readable} THEN try_cast({value} AS TIMESTAMP) END"


INSTRUMENT_WINDOW = "PARTITION BY isin ORDER BY trade_date"
VALID_TIME = "regexp_full_match(bar_time, '([01][0-9]|2[0-3]):[0-5][0-9]')"
MINUTE_OF_DAY = (
    "(try_cast(bar_time[1:2] AS INTEGER) * 60 + try_cast(bar_time[4:5] AS INTEGER))"
)
BAR_TIMESTAMP = f"(trade_date + to_minutes({MINUTE_OF_DAY}))"

ARRIVAL_DELAY = f"""CASE WHEN {VALID_TIME}
    THEN floor((epoch_us(received_at) - epoch_us({BAR_TIMESTAMP})) / 1e6)::BIGINT - 60 END"""

HAS_PRICES = """coalesce(NOT (isnan(start_price) OR isnan(end_price)
                              OR isnan(min_price) OR isnan(max_price)), false)"""

IS_COMPLETE = f"""(isin IS NOT NULL AND mnemonic IS NOT NULL AND trade_date IS NOT NULL
    AND bar_time IS NOT NULL AND traded_volume IS NOT NULL AND {HAS_PRICES})"""

USABLE_BARS = f"""
SELECT *, {MINUTE_OF_DAY} AS minute_no, {BAR_TIMESTAMP} AS moment FROM minute_bars
WHERE {IS_COMPLETE} AND {VALID_TIME} AND traded_volume >= 0
  AND least(start_price, end_price, min_price, max_price) > 0
  AND isfinite(greatest(start_price, end_price, min_price, max_price))"""

USABLE_DAYS = (
    f"SELECT isin, trade_date, {candle_aggregates()} FROM ({USABLE_BARS}) GROUP BY ALL"
)

DAILY_RETURNS = f"""
SELECT *, close_price / lag(close_price) OVER ({INSTRUMENT_WINDOW}) - 1 AS daily_return FROM ({USABLE_DAYS})"""

RECORDED_DAYS = f"""
SELECT recorded_day AS source_date, count(*) AS entries,
       min(processed) AS first_processed, max(processed) AS last_processed
FROM (SELECT ({_parse_ledger_timestamp("source_date")})::DATE AS recorded_day,
             {_parse_ledger_timestamp("datetime_of_processing")} AS processed FROM run_ledger)
WHERE recorded_day IS NOT NULL GROUP BY ALL"""

SOURCE_COLUMNS = """
SELECT isin, mnemonic, trade_date, bar_time,
       start_price, end_price, min_price, max_price, traded_volume
FROM minute_bars"""

COMPLETE_BARS = f"{SOURCE_COLUMNS} WHERE {IS_COMPLETE}"

DAILY_REPORT = build_report_sql(COMPLETE_BARS)

RENAMED_BARS = f"""
SELECT isin, mnemonic, trade_date, bar_time, start_price, end_price, min_price AS minimum_price_eur,
       max_price AS maximum_price_eur, traded_volume AS daily_traded_volume
FROM ({COMPLETE_BARS})"""

ROUNDED_BARS = f"""
SELECT * REPLACE ({round_to_cents("start_price")} AS start_price, {round_to_cents("end_price")} AS end_price,
                  {round_to_cents("min_price")} AS min_price, {round_to_cents("max_price")} AS max_price)
FROM ({COMPLETE_BARS})"""

BAR_OPEN_CLOSE = f"""
SELECT isin, trade_date, bar_time, start_price, end_price, traded_volume,
       first_value(start_price) OVER (
           PARTITION BY isin, trade_date ORDER BY bar_time, start_price) AS opening_price_eur,
       first_value(end_price) OVER (
           PARTITION BY isin, trade_date ORDER BY bar_time DESC, end_price DESC) AS closing_price_eur
FROM ({COMPLETE_BARS})"""

BARS_WITH_OPEN = f"SELECT * EXCLUDE (closing_price_eur) FROM ({BAR_OPEN_CLOSE})"

BARS_WITH_CLOSE = f"SELECT * EXCLUDE (opening_price_eur) FROM ({BAR_OPEN_CLOSE})"

DAILY_CANDLES = f"SELECT isin, trade_date, {candle_aggregates()} FROM ({COMPLETE_BARS}) GROUP BY ALL"

PREVIOUS_OPENS = f"""
SELECT isin, trade_date, open_price, lag(trade_date) OVER ({INSTRUMENT_WINDOW}) AS previous_date,
       lag(open_price) OVER ({INSTRUMENT_WINDOW}) AS previous_open
FROM ({DAILY_CANDLES})"""

REPORTED_OPENS = (
    f"SELECT * FROM ({PREVIOUS_OPENS}) WHERE trade_date >= DATE '2022-04-04'"
)

UNROUNDED_CHANGES = f"""
SELECT isin, trade_date, open_price, {percent_change("open_price", "previous_open")} AS change_pct
FROM ({PREVIOUS_OPENS})"""

INSTRUMENT_CALENDARS = f"""
SELECT isin, {date_series("first_date", "last_date")} AS source_date
FROM (SELECT isin, min(trade_date) AS first_date, max(trade_date) AS last_date
      FROM minute_bars WHERE isin IS NOT NULL GROUP BY isin)"""

LAST_ARRIVALS = """
SELECT strftime(trade_date, '%Y-%m-%d') AS source_date,
       strftime(max(received_at), '%Y-%m-%d %H:%M:%S') AS last_received
FROM minute_bars WHERE trade_date IS NOT NULL GROUP BY trade_date"""

_DAILY_BAR_COUNT = (
    "(SELECT count(*) FROM minute_bars WHERE trade_date = source_date) AS bars"
)

PROCESSED_DAYS = f"SELECT source_date, {_DAILY_BAR_COUNT} FROM ({RECORDED_DAYS})"

FIRST_MISSING_DAY = f"""
SELECT first_date, last_date, min(source_date) AS first_report_date
FROM (SELECT *, {date_series("first_date", "last_date")} AS source_date
      FROM (SELECT DATE '2022-04-04' AS first_date, max(trade_date) AS last_date FROM minute_bars))
     ANTI JOIN ({RECORDED_DAYS}) USING (source_date)
GROUP BY ALL"""

DAYS_TO_RECORD = f"""
SELECT source_date, {_DAILY_BAR_COUNT}
FROM (SELECT {date_series("first_report_date", "last_date")} AS source_date
      FROM ({FIRST_MISSING_DAY}))"""
