WITH checked AS (
  SELECT * REPLACE (make_timestamp(epoch_us(ingestion_time2)) AS ingestion_time2),
         len([p FOR p IN [open, high, low, close] IF isfinite(p) AND p > 0]) < 4 AS bad_price
  FROM landed_bars
)
SELECT * EXCLUDE (bad_price), concat_ws(',',
  CASE WHEN date IS NULL OR coalesce(symbol, '') = '' THEN 'missing_key' END,
  CASE WHEN bad_price THEN 'bad_price'
       WHEN high < low OR high < open OR high < close OR low > open OR low > close THEN 'bad_range' END,
  CASE WHEN volume IS NULL OR volume < 0 THEN 'bad_volume' END,
  CASE WHEN ingestion_time2 IS NULL OR batch_id IS NULL OR batch_date IS NULL THEN 'missing_stamp' END
) AS reasons
FROM checked WHERE reasons <> ''
