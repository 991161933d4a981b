-- The most recent fetch of each symbol and date.
SELECT * FROM (${typed_history})
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, row_id DESC) = 1
