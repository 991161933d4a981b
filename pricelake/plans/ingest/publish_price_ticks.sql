WITH kept AS (
  SELECT *, coalesce(timestamp < max(timestamp) OVER (PARTITION BY symbol ORDER BY seq), false) AS is_late
  FROM price_ticks JOIN watchlist USING (symbol) WHERE isfinite(price)
), paired AS (
  SELECT *, CASE WHEN NOT is_late
              THEN coalesce(lag(price) OVER (PARTITION BY symbol, is_late ORDER BY seq), initial_price) END AS previous
  FROM kept
)
SELECT symbol AS message_key, * EXCLUDE (seq) FROM (${with_cent_changes})
