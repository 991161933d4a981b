WITH paired AS (
  SELECT *, coalesce(last_value(price IGNORE NULLS) OVER earlier, initial_price) AS previous
  FROM (SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM price_ticks)
  LEFT JOIN watchlist USING (symbol)
  WINDOW earlier AS (PARTITION BY symbol ORDER BY timestamp, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
${with_cent_changes}
