WITH slots AS (
  SELECT symbol, date, time_bucket(INTERVAL 5 MINUTE, timestamp) AS slot, count(*) AS ticks,
         last(price ORDER BY timestamp, seq) AS price, max(timestamp) AS price_time
  FROM (${traded_ticks}) GROUP BY 1, 2, 3
), grid AS (
  SELECT symbol, unnest(generate_series(min(slot), max(slot), INTERVAL 5 MINUTE)) AS slot_start
  FROM slots GROUP BY symbol, date
)
SELECT g.symbol, slot_start, CASE WHEN slot = slot_start THEN ticks ELSE 0 END AS tick_count, price, price_time
FROM grid g ASOF JOIN slots s ON g.symbol = s.symbol AND slot_start >= slot
