-- Fetched rows with a valid date; non-finite prices are null.
SELECT * FROM (
  SELECT row_id, symbol,
         try_cast(regexp_extract(date, '^\d{4}-\d\d-\d\d') AS DATE) AS date,
         CASE WHEN isfinite(open) THEN open END AS open,
         CASE WHEN isfinite(high) THEN high END AS high,
         CASE WHEN isfinite(low) THEN low END AS low,
         CASE WHEN isfinite(close) THEN close END AS close,
         volume, dividends, stock_splits, make_timestamp(epoch_us(fetched_at)) AS fetched_at
  FROM vendor_history
) WHERE date IS NOT NULL
