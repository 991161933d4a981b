SELECT *, count(*) OVER (PARTITION BY symbol, date) AS copies
FROM (${keyed_bars})
QUALIFY row_number() OVER (
  PARTITION BY symbol, date
  ORDER BY ingestion_time2 DESC, open DESC, close DESC, high DESC, low DESC, volume DESC, batch_id DESC, batch_date DESC
) = 1
