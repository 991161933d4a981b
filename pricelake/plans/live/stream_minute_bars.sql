WITH on_time AS (
  SELECT * FROM (${traded_ticks})
  QUALIFY timestamp >= max(timestamp) OVER (PARTITION BY symbol ORDER BY seq) - INTERVAL 10 MINUTE
)
SELECT symbol, date_trunc('minute', timestamp) AS bar_start,
       first(price ORDER BY timestamp, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY timestamp, seq) AS close, sum(volume)::BIGINT AS volume, count(*) AS tick_count
FROM on_time GROUP BY 1, 2
