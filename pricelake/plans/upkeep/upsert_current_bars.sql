WITH versions AS (
  SELECT date, symbol, open, high, low, close, volume, ingestion_time2, true AS landed FROM (${keyed_bars})
  UNION ALL
  SELECT date, symbol, open, high, low, close, volume, ingestion_time2, false
  FROM (${decoded_messages}) WHERE topic = 'bars'
)
SELECT * EXCLUDE (landed),
       CASE WHEN landed THEN 'kept' WHEN bool_or(landed) OVER bar THEN 'updated' ELSE 'inserted' END AS origin
FROM versions WHERE date IS NOT NULL AND symbol <> ''
WINDOW bar AS (PARTITION BY symbol, date)
QUALIFY row_number() OVER (
  bar ORDER BY ingestion_time2 DESC, open DESC, close DESC, high DESC, low DESC, volume DESC, landed DESC
) = 1
