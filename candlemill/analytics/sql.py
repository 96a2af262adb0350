"""DuckDB SQL reference implementations of this package's queries, used to verify results in tests."""

from candlemill.operators.sql import (
    INSTRUMENT_WINDOW,
    DAILY_CANDLES,
    DAILY_RETURNS,
    USABLE_BARS,
    USABLE_DAYS,
    candle_aggregates,
    round_to_cents,
    percent_change,
)

_TURNOVER = "(min_price + max_price + end_price) / 3 * traded_volume"

_MINUTE_PRICES = f"""
SELECT isin, trade_date, moment, max(end_price) AS price FROM ({USABLE_BARS}) GROUP BY ALL"""

_CLIPPED_RETURNS = f"""
SELECT *, CASE WHEN abs(daily_return) > 0.2 THEN sign(daily_return) * 0.2 ELSE daily_return END AS limited
FROM ({DAILY_RETURNS})"""

PLAUSIBLE_RETURNS = f"""
SELECT isin, trade_date, daily_return FROM ({DAILY_RETURNS}) WHERE abs(daily_return) <= 0.2"""

CLOSE_TO_CLOSE_REPORT = f"""
SELECT isin, trade_date, previous_date,
       {round_to_cents("d.open_price")} AS open_price, {round_to_cents("d.close_price")} AS close_price,
       {round_to_cents("close_change")} AS close_change_pct, {round_to_cents("overnight")} AS overnight_pct,
       {round_to_cents("intraday")} AS intraday_pct
FROM (SELECT *, {percent_change("close_price", "previous_close")} AS close_change,
             {percent_change("open_price", "previous_close")} AS overnight,
             {percent_change("close_price", "open_price")} AS intraday
      FROM (SELECT *, lag(trade_date) OVER ({INSTRUMENT_WINDOW}) AS previous_date,
                   lag(close_price) OVER ({INSTRUMENT_WINDOW}) AS previous_close
            FROM ({DAILY_CANDLES}))) AS d
WHERE trade_date >= DATE '2022-04-04'"""

EURO_CONVERTED_REPORT = f"""
WITH rated AS (
    SELECT *, CASE WHEN currency = 'EUR' THEN 1 ELSE (
        SELECT units_per_eur FROM fx_rates AS r
        WHERE r.currency = b.currency AND rate_date <= trade_date
          AND units_per_eur > 0 AND isfinite(units_per_eur)
        ORDER BY rate_date DESC, published_at DESC, units_per_eur DESC LIMIT 1) END AS rate
    FROM ({USABLE_BARS}) AS b),
converted AS (
    SELECT isin, trade_date, {candle_aggregates()}
    FROM (SELECT * REPLACE (start_price / rate AS start_price, end_price / rate AS end_price,
                            min_price / rate AS min_price, max_price / rate AS max_price)
          FROM rated WHERE rate IS NOT NULL)
    GROUP BY ALL)
SELECT isin, trade_date, open_price, close_price, low_price, high_price,
       coalesce(volume, 0) AS volume, unconverted_bars
FROM (SELECT isin, trade_date, count(*) - count(rate) AS unconverted_bars FROM rated GROUP BY ALL)
     LEFT JOIN converted USING (isin, trade_date)"""

_LATEST_CORPORATE_ACTIONS = """
SELECT * FROM corporate_actions
QUALIFY row_number() OVER (PARTITION BY isin, ex_date, action_type
                           ORDER BY announced_at DESC, action_id DESC) = 1
    AND price_factor > 0 AND isfinite(price_factor)"""

ADJUSTED_CLOSES = f"""
SELECT *, adjusted_close / lag(adjusted_close) OVER ({INSTRUMENT_WINDOW}) - 1 AS adjusted_return
FROM (SELECT *, close_price * adjustment AS adjusted_close
      FROM (SELECT isin, trade_date, close_price,
                   coalesce((SELECT product(price_factor) FROM ({_LATEST_CORPORATE_ACTIONS}) AS a
                             WHERE a.isin = d.isin AND ex_date > trade_date), 1) AS adjustment
            FROM ({USABLE_DAYS}) AS d))"""

UNEXPLAINED_JUMPS = f"""
SELECT isin, trade_date, close_price, adjusted_return,
       CASE WHEN abs(log_close - lag(log_close, 2) OVER w) < ln(1.1) THEN 'recovery'
            WHEN abs(lead(log_close) OVER w - lag(log_close) OVER w) < ln(1.1) THEN 'spike'
            WHEN lead(log_close) OVER w IS NULL THEN 'open' ELSE 'lasting' END AS verdict
FROM (SELECT *, ln(adjusted_close) AS log_close FROM ({ADJUSTED_CLOSES}))
WINDOW w AS ({INSTRUMENT_WINDOW}) QUALIFY abs(log_close - lag(log_close) OVER w) >= ln(1.1)"""

CALENDAR_FILLED_CLOSES = f"""
WITH traded AS ({USABLE_DAYS}),
wanted AS (
    SELECT isin, calendar_date
    FROM (SELECT isin, min(trade_date) AS born, max(trade_date) AS gone FROM traded GROUP BY isin)
         JOIN market_calendar ON is_trading_day AND calendar_date BETWEEN born AND gone)
SELECT w.isin, calendar_date AS trade_date, close_price, t.trade_date AS price_date,
       (calendar_date - t.trade_date)::INTEGER AS stale_days,
       if(calendar_date = t.trade_date, t.volume, 0) AS volume
FROM wanted AS w ASOF JOIN traded AS t ON w.isin = t.isin AND calendar_date >= t.trade_date"""

HOURLY_PRICE_SNAPSHOTS = f"""
WITH prices AS ({_MINUTE_PRICES}),
snapshots AS (
    SELECT *, trade_date + to_hours(snapshot_hour) AS taken_at
    FROM (SELECT isin, trade_date, unnest(range(8, 17))::INTEGER AS snapshot_hour
          FROM (SELECT DISTINCT isin, trade_date FROM prices)))
SELECT s.isin, s.trade_date, snapshot_hour, price AS last_price,
       date_diff('minute', moment, taken_at) AS age_minutes
FROM snapshots AS s ASOF LEFT JOIN prices AS p ON s.isin = p.isin AND taken_at > moment"""

INTRADAY_RESAMPLE = f"""
SELECT width_minutes, isin, trade_date,
       strftime(time_bucket(to_minutes(width_minutes), moment), '%H:%M') AS bucket_start,
       {candle_aggregates()}, count(*) AS bars
FROM (SELECT *, unnest([5, 60]) AS width_minutes FROM ({USABLE_BARS})) GROUP BY ALL"""

PERIOD_ROLLUP = f"""
SELECT *, (open_price - lag(open_price) OVER w) / lag(open_price) OVER w * 100 AS change_pct
FROM (SELECT period_type, date_trunc(period_type, trade_date)::DATE AS period_start, isin,
             {candle_aggregates("moment")}, count(DISTINCT trade_date) AS days_traded
      FROM (SELECT *, unnest(['week', 'month']) AS period_type FROM ({USABLE_BARS})) GROUP BY ALL)
WINDOW w AS (PARTITION BY isin, period_type ORDER BY period_start)"""

DAILY_VWAP = f"""
SELECT isin, trade_date, sum(traded_volume)::BIGINT AS volume, sum({_TURNOVER}) AS turnover,
       turnover / nullif(volume, 0) AS vwap, coalesce(sum(number_of_trades), 0)::BIGINT AS trades
FROM ({USABLE_BARS}) GROUP BY isin, trade_date"""

INTRADAY_VOLUME_PROFILE = f"""
SELECT *, volume / nullif(sum(volume) OVER w, 0) AS volume_share,
       sum(volume) OVER (w ORDER BY slot_start) / nullif(sum(volume) OVER w, 0) AS cumulative_share
FROM (SELECT isin, strftime(time_bucket(INTERVAL 30 MINUTE, moment), '%H:%M') AS slot_start,
             sum(traded_volume)::BIGINT AS volume, count(DISTINCT trade_date) AS active_days
      FROM ({USABLE_BARS}) GROUP BY ALL)
WINDOW w AS (PARTITION BY isin)"""

TURNOVER_RANKING = f"""
SELECT *, row_number() OVER ranked AS turnover_rank,
       turnover / nullif(sum(turnover) OVER peers, 0) AS turnover_share,
       sum(turnover) OVER ranked / nullif(sum(turnover) OVER peers, 0) AS cumulative_share
FROM (SELECT date_trunc('month', trade_date)::DATE AS month_start, currency, isin,
             list_sum(list_sort(list({_TURNOVER}))) AS turnover
      FROM ({USABLE_BARS}) GROUP BY ALL)
WINDOW peers AS (PARTITION BY month_start, currency),
       ranked AS (PARTITION BY month_start, currency ORDER BY turnover DESC, isin)"""

VOLUME_SPIKES = f"""
SELECT isin, trade_date, volume, avg(volume) OVER w AS baseline_volume,
       volume / nullif(baseline_volume, 0) AS volume_ratio
FROM ({USABLE_DAYS})
WINDOW w AS ({INSTRUMENT_WINDOW} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 20 AND baseline_volume > 0 AND volume::HUGEINT * 20 > 3 * sum(volume) OVER w"""

TOP_MOVERS = f"""
SELECT trade_date, if(daily_return > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY trade_date, side
                           ORDER BY abs(daily_return) DESC, isin))::INTEGER AS mover_rank,
       isin, close_price, daily_return
FROM ({DAILY_RETURNS}) WHERE daily_return <> 0 QUALIFY mover_rank <= 10"""

MARKET_BREADTH_INDEX = f"""
SELECT *, 100 * product(1 + market_return) OVER (ORDER BY trade_date) AS index_level
FROM (SELECT trade_date, count(*) AS instruments, count(*) FILTER (daily_return > 0) AS advancers,
             count(*) FILTER (daily_return < 0) AS decliners,
             count(*) FILTER (daily_return = 0) AS unchanged, coalesce(avg(limited), 0) AS market_return
      FROM ({_CLIPPED_RETURNS}) GROUP BY trade_date)"""

MARKET_BETA = f"""
SELECT isin, count(*) AS return_days,
       CASE WHEN count(DISTINCT market) > 1 THEN regr_slope(limited, market) END AS beta,
       CASE WHEN count(DISTINCT market) > 1 THEN regr_intercept(limited, market) END AS alpha,
       CASE WHEN count(DISTINCT market) > 1 AND count(DISTINCT limited) > 1
            THEN regr_r2(limited, market) END AS r_squared
FROM (SELECT *, avg(limited) OVER (PARTITION BY trade_date) AS market
      FROM ({_CLIPPED_RETURNS}) WHERE limited IS NOT NULL)
GROUP BY isin HAVING return_days >= 20"""

MOMENTUM_QUINTILES = f"""
WITH signals AS (
    SELECT *, close_price / lag(close_price, 20) OVER ({INSTRUMENT_WINDOW}) - 1 AS momentum,
           lead(close_price) OVER ({INSTRUMENT_WINDOW}) / close_price - 1 AS forward_return
    FROM ({USABLE_DAYS}))
SELECT trade_date, (5 * (place - 1) // n + 1)::INTEGER AS quintile, count(*) AS instruments,
       avg(momentum) AS mean_momentum, avg(forward_return) AS mean_forward_return
FROM (SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY momentum, isin) AS place,
             count(*) OVER (PARTITION BY trade_date) AS n
      FROM signals WHERE momentum IS NOT NULL)
GROUP BY ALL"""

MOVING_AVERAGE_BANDS = f"""
SELECT isin, trade_date, close_price,
       CASE WHEN len(closes) >= 5 THEN list_avg(closes[-5:]) END AS sma_5,
       CASE WHEN len(closes) = 20 THEN list_avg(closes) END AS sma_20,
       sma_20 + 2 * list_stddev_pop(closes) AS upper_band,
       sma_20 - 2 * list_stddev_pop(closes) AS lower_band
FROM (SELECT *, list(close_price) OVER ({INSTRUMENT_WINDOW} ROWS 19 PRECEDING) AS closes FROM ({USABLE_DAYS}))"""

EMA_MACD = f"""
WITH averaged AS (
    SELECT isin, trade_date, close_price,
           list_reduce(closes, lambda e, x: e + (x - e) * 2 / 13) AS ema_12,
           list_reduce(closes, lambda e, x: e + (x - e) * 2 / 27) AS ema_26
    FROM (SELECT *, list(close_price) OVER ({INSTRUMENT_WINDOW}) AS closes FROM ({USABLE_DAYS})))
SELECT * EXCLUDE (macds), list_reduce(macds, lambda e, x: e + (x - e) * 2 / 10) AS macd_signal
FROM (SELECT *, ema_12 - ema_26 AS macd, list(ema_12 - ema_26) OVER ({INSTRUMENT_WINDOW}) AS macds FROM averaged)"""

INTRADAY_RSI = f"""
WITH moves AS (
    SELECT *, price - lag(price) OVER (PARTITION BY isin ORDER BY moment) AS step FROM ({_MINUTE_PRICES})),
so_far AS (
    SELECT isin, trade_date,
           list_filter(flatten(list(steps) OVER ({INSTRUMENT_WINDOW})), lambda x: x IS NOT NULL) AS all_steps
    FROM (SELECT isin, trade_date, list(step ORDER BY moment) AS steps FROM moves GROUP BY ALL)),
sides AS (
    SELECT *, [greatest(x, 0) FOR x IN all_steps] AS gains, [greatest(-x, 0) FOR x IN all_steps] AS losses
    FROM so_far),
smoothed AS (
    SELECT *,
           list_reduce([list_avg(gains[:14])] || gains[15:], lambda a, x: (13 * a + x) / 14) AS gain,
           list_reduce([list_avg(losses[:14])] || losses[15:], lambda a, x: (13 * a + x) / 14) AS loss
    FROM sides)
SELECT isin, trade_date, len(all_steps) AS price_moves,
       CASE WHEN price_moves < 14 THEN NULL WHEN gain + loss = 0 THEN 50
            ELSE 100 * gain / (gain + loss) END AS rsi
FROM smoothed"""

ROLLING_VOLATILITY = f"""
SELECT isin, trade_date, stddev_samp(daily_return) OVER w * sqrt(252) AS volatility,
       min(daily_return) OVER w AS worst_return
FROM ({DAILY_RETURNS}) WINDOW w AS ({INSTRUMENT_WINDOW} ROWS 19 PRECEDING)
QUALIFY count(daily_return) OVER w = 20"""

REALIZED_VOLATILITY = f"""
SELECT isin, trade_date, count(*) AS traded_minutes,
       sqrt(sum(step * step)) AS realized_volatility, max(abs(step)) AS largest_move
FROM (SELECT *, ln(price / lag(price) OVER (PARTITION BY isin, trade_date ORDER BY moment)) AS step
      FROM ({_MINUTE_PRICES}))
GROUP BY ALL"""

MAX_DRAWDOWN = f"""
WITH closes AS (SELECT *, max(close_price) OVER ({INSTRUMENT_WINDOW}) AS peak FROM ({USABLE_DAYS})),
troughs AS (
    SELECT isin, peak, close_price / peak - 1 AS max_drawdown,
           CASE WHEN max_drawdown < 0 THEN trade_date END AS trough_date
    FROM closes QUALIFY row_number() OVER (PARTITION BY isin ORDER BY max_drawdown, trade_date) = 1)
SELECT isin, max_drawdown,
       max(trade_date) FILTER (trade_date < trough_date AND close_price = t.peak) AS peak_date,
       trough_date,
       min(trade_date) FILTER (trade_date > trough_date AND close_price >= t.peak) AS recovery_date
FROM troughs AS t JOIN closes USING (isin) GROUP BY ALL"""

CORRELATED_PAIRS = f"""
WITH kept AS ({PLAUSIBLE_RETURNS})
SELECT a.isin AS isin_a, b.isin AS isin_b, count(*) AS common_days,
       corr(a.daily_return, b.daily_return) AS correlation
FROM kept AS a JOIN kept AS b ON a.trade_date = b.trade_date AND a.isin < b.isin
GROUP BY ALL
HAVING common_days >= 40 AND correlation >= 0.8
   AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)"""

CORRELATION_CLUSTERS = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({CORRELATED_PAIRS}),
links AS (SELECT isin_a, isin_b FROM pairs UNION ALL SELECT isin_b, isin_a FROM pairs),
reach(isin, other) AS (
    SELECT isin, isin FROM ({USABLE_BARS})
    UNION SELECT isin, isin_b FROM reach JOIN links ON other = isin_a)
SELECT isin, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       (SELECT count(*) FROM links WHERE isin_a = isin) AS direct_links
FROM (SELECT isin, min(other) AS cluster_id FROM reach GROUP BY isin)"""

BREAKOUT_BACKTEST = f"""
WITH days AS (
    SELECT isin, trade_date, adjusted_close AS price, row_number() OVER ({INSTRUMENT_WINDOW}) AS day_no,
           max(adjusted_close) OVER ({INSTRUMENT_WINDOW} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS high,
           min(adjusted_close) OVER ({INSTRUMENT_WINDOW} ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS low
    FROM ({ADJUSTED_CLOSES})),
sells AS (SELECT isin, day_no AS sell_no FROM days WHERE day_no > 10 AND low - price > 1e-9 * low),
buys AS (
    SELECT days.isin, day_no, min(sell_no) + 1 AS exit_no
    FROM days LEFT JOIN sells ON sells.isin = days.isin AND sell_no > day_no
    WHERE day_no > 20 AND price - high > 1e-9 * price GROUP BY ALL),
positions AS (SELECT isin, min(day_no) + 1 AS entry_no, exit_no FROM buys GROUP BY ALL),
last_prices AS (SELECT isin, arg_max(price, day_no) AS last_price FROM days GROUP BY ALL)
SELECT p.isin, bought.trade_date AS entry_date, bought.price AS entry_price, sold.trade_date AS exit_date,
       coalesce(sold.price, last_price) AS exit_price, exit_price * 0.999 / (entry_price * 1.001) - 1 AS net_return
FROM positions AS p JOIN last_prices USING (isin)
JOIN days AS bought ON bought.isin = p.isin AND bought.day_no = entry_no
LEFT JOIN days AS sold ON sold.isin = p.isin AND sold.day_no = exit_no"""

PORTFOLIO_VALUE_AT_RISK = f"""
WITH held AS (
    SELECT isin, trade_date, adjusted_return, dense_rank() OVER (ORDER BY trade_date) AS day_no
    FROM ({ADJUSTED_CLOSES}) JOIN market_calendar ON calendar_date = trade_date AND is_trading_day),
losses AS (
    SELECT h.trade_date, h.day_no, ahead, count(*) AS instruments, -avg(coalesce(s.adjusted_return, 0)) AS loss
    FROM (SELECT *, unnest(range(-39, 2)) AS ahead FROM held WHERE day_no > 40) AS h
    LEFT JOIN held AS s ON s.isin = h.isin AND s.day_no = h.day_no + ahead
    WHERE h.day_no + ahead <= (SELECT max(day_no) FROM held) GROUP BY ALL)
SELECT trade_date, instruments, worst[3] AS value_at_risk, (worst[1] + worst[2]) / 2 AS expected_shortfall,
       next_loss, next_loss - worst[3] > 1e-9 AS breached
FROM (SELECT trade_date, instruments, list(loss ORDER BY loss DESC) FILTER (ahead < 1) AS worst,
             max(loss) FILTER (ahead = 1) AS next_loss
      FROM losses GROUP BY ALL)"""
