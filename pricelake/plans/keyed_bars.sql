-- Landed bars that have a symbol and a date; non-finite prices are null.
SELECT * REPLACE (
  CASE WHEN isfinite(open) THEN open END AS open, CASE WHEN isfinite(high) THEN high END AS high,
  CASE WHEN isfinite(low) THEN low END AS low, CASE WHEN isfinite(close) THEN close END AS close,
  make_timestamp(epoch_us(ingestion_time2)) AS ingestion_time2
)
FROM landed_bars WHERE symbol IS NOT NULL AND date IS NOT NULL
