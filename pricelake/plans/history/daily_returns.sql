SELECT *, product(1 + coalesce(total_return, 0)) OVER (PARTITION BY symbol ORDER BY date) AS growth FROM (
  SELECT symbol, date, close, previous_close, (close - previous_close) / previous_close AS price_return,
         CASE WHEN open > 0 THEN (open - previous_close) / previous_close END AS overnight_gap,
         (close - previous_close + CASE WHEN isfinite(dividends) AND dividends > 0 THEN dividends ELSE 0 END)
           / previous_close AS total_return
  FROM (${closed_bars})
)
