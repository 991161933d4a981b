WITH near AS (
  SELECT *, list_sort(list(price) OVER w) AS prices FROM (${traded_ticks})
  WINDOW w AS (PARTITION BY symbol, date ORDER BY timestamp, seq ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
)
SELECT seq, symbol, timestamp, price, prices[(len(prices) + 1) // 2] AS local_median
FROM near WHERE len(prices) >= 3 AND abs(price / local_median - 1) > 0.1
