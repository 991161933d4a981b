SELECT symbol, date, close, max(close) OVER with_today AS year_high, min(close) OVER with_today AS year_low,
       (max({'close': close, 'date': date}) OVER with_today).date AS year_high_date,
       coalesce(close > max(close) OVER lookback, false) AS new_high,
       coalesce(close < min(close) OVER lookback, false) AS new_low
FROM (${closed_bars})
WINDOW with_today AS (PARTITION BY symbol ORDER BY date RANGE INTERVAL 364 DAYS PRECEDING),
       lookback AS (
         PARTITION BY symbol ORDER BY date RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
       )
