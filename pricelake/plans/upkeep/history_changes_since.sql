WITH old AS (
  SELECT * FROM (${typed_history}) WHERE fetched_at < TIMESTAMP '2025-12-16'
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, row_id DESC) = 1
)
SELECT symbol, date, CASE WHEN o.row_id IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       CASE WHEN o.row_id IS NOT NULL THEN concat_ws(',',
         CASE WHEN o.open IS DISTINCT FROM n.open THEN 'open' END,
         CASE WHEN o.high IS DISTINCT FROM n.high THEN 'high' END,
         CASE WHEN o.low IS DISTINCT FROM n.low THEN 'low' END,
         CASE WHEN o.close IS DISTINCT FROM n.close THEN 'close' END,
         CASE WHEN o.volume IS DISTINCT FROM n.volume THEN 'volume' END
       ) END AS changed_fields,
       o.close AS old_close, n.close AS new_close, o.volume AS old_volume, n.volume AS new_volume
FROM (${latest_history}) n LEFT JOIN old o USING (symbol, date)
WHERE changed_fields IS DISTINCT FROM ''
