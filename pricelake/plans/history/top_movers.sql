WITH moves AS (
  SELECT *, (close - open) / open * 100 AS daily_change, CASE WHEN close > open THEN 'gainer' ELSE 'loser' END AS side
  FROM (${closed_bars}) WHERE open > 0 AND close <> open AND symbol IN (SELECT symbol FROM watchlist)
)
SELECT date, side, (row_number() OVER w)::INTEGER AS position, symbol, open, close, daily_change
FROM moves WINDOW w AS (PARTITION BY date, side ORDER BY abs(daily_change) DESC, symbol)
QUALIFY row_number() OVER w <= 10
