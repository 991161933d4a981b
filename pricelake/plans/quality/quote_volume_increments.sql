WITH topped AS (
  SELECT *, greatest(0, max(volume) OVER earlier) AS top FROM (${priced_quotes})
  WINDOW earlier AS (
    PARTITION BY symbol, date ORDER BY fetched_at, response_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  )
)
SELECT response_id, symbol, fetched_at, volume AS day_volume,
       greatest(volume - top, 0) AS volume_increment, volume < top AS fell
FROM topped
