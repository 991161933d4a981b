-- The latest bars that have a usable close, numbered, with their returns.
SELECT *, row_number() OVER w AS n, lag(close) OVER w AS previous_close, close / lag(close) OVER w - 1 AS r
FROM (${latest_history}) WHERE close > 0
WINDOW w AS (PARTITION BY symbol ORDER BY date)
