SELECT symbol, date, close, CASE WHEN n >= 20 THEN avg(close) OVER w END AS middle,
       middle + 2 * stddev_pop(close) OVER w AS upper_band, middle - 2 * stddev_pop(close) OVER w AS lower_band,
       CASE WHEN n >= 21 THEN stddev_samp(r) OVER w * sqrt(252) END AS volatility
FROM (${closed_bars}) WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
