WITH board AS (
  SELECT *, count(*) OVER (PARTITION BY symbol) AS messages FROM (${identified_ticks}) WHERE price > 0
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC, seq DESC) = 1
)
SELECT symbol, price, change, percent_change, timestamp, seq, coalesce(messages, 0) AS updates
FROM watchlist LEFT JOIN board USING (symbol)
