WITH ticks AS (
  SELECT min(seq) AS seq, symbol, timestamp, price, change FROM (${identified_ticks})
  WHERE price IS NOT NULL AND change IS NOT NULL AND volume IS NOT NULL
  GROUP BY symbol, timestamp, price, change, volume
)
SELECT *, lag(price) OVER w AS previous_price, lag(timestamp) OVER w AS previous_time
FROM ticks WINDOW w AS (PARTITION BY symbol ORDER BY timestamp, seq)
QUALIFY abs(price - change - previous_price) > 0.005
