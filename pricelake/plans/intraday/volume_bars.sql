WITH numbered AS (
  SELECT *, ((sum(volume) OVER (PARTITION BY symbol, date ORDER BY timestamp, seq) - volume) // 250000)::BIGINT
           AS bar_number
  FROM (${traded_ticks})
)
SELECT symbol, date, bar_number, min(timestamp) AS start_time, max(timestamp) AS end_time,
       first(price ORDER BY timestamp, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY timestamp, seq) AS close, sum(volume)::BIGINT AS volume, count(*) AS tick_count
FROM numbered GROUP BY symbol, date, bar_number
