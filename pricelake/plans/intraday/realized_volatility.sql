WITH slots AS (
  SELECT symbol, date, time_bucket(INTERVAL 5 MINUTE, timestamp) AS slot, last(price ORDER BY timestamp, seq) AS price
  FROM (${traded_ticks}) GROUP BY 1, 2, 3
), steps AS (
  SELECT *, ln(price / lag(price) OVER (PARTITION BY symbol, date ORDER BY slot)) AS step FROM slots
)
SELECT symbol, date, count(step) AS moves, sqrt(sum(step * step)) AS volatility,
       sqrt(sum(step * step * (step < 0)::INTEGER)) AS downside_volatility, max(abs(step)) AS largest_move
FROM steps GROUP BY symbol, date
