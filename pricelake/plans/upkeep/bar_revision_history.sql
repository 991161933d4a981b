WITH fetches AS (
  SELECT * FROM (${typed_history})
  QUALIFY row_id = max(row_id) OVER (PARTITION BY symbol, date, fetched_at)
), starts AS (
  SELECT * FROM fetches
  QUALIFY (open, high, low, close, volume)
    IS DISTINCT FROM lag((open, high, low, close, volume)) OVER (PARTITION BY symbol, date ORDER BY fetched_at)
)
SELECT symbol, date, (row_number() OVER w)::INTEGER AS version, open, high, low, close, volume,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY symbol, date ORDER BY fetched_at)
