WITH counted AS (
  SELECT batch_date, symbol,
         (SELECT count(*) FROM landed_bars b WHERE b.batch_date = r.batch_date AND b.symbol = w.symbol) AS bar_rows
  FROM (SELECT DISTINCT batch_date FROM landed_bars WHERE batch_date IS NOT NULL) r, watchlist w
)
SELECT *, bar_rows > 0 AS has_data,
       count(*) FILTER (bar_rows > 0) OVER run AS successful_symbols,
       count(*) FILTER (bar_rows = 0) OVER run AS failed_symbols
FROM counted WINDOW run AS (PARTITION BY batch_date)
