WITH averages AS (
  SELECT *, avg(close) OVER (w ROWS 19 PRECEDING) AS short_average,
         avg(close) OVER (w ROWS 49 PRECEDING) AS long_average
  FROM (${closed_bars}) WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date, CASE WHEN short_average > long_average THEN 'up' ELSE 'down' END AS direction,
       close, short_average, long_average
FROM averages WHERE n >= 50 AND abs(short_average - long_average) > 1e-9 * long_average
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY date)
