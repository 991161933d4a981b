-- The messages of both topics with every field typed.
WITH texts AS (
  SELECT topic, seq, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
         nullif(try(decode(key)), '') AS message_key, try(decode(value)) AS text,
         coalesce(octet_length(value), 0) AS value_bytes
  FROM (SELECT 'bars' AS topic, * FROM bar_messages UNION ALL SELECT 'ticks', * FROM tick_messages)
), objects AS (
  SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text::JSON END AS body FROM texts
), fields AS (
  SELECT *,
         map_from_entries([(k, body ->> k) FOR k IN json_keys(body) IF json_type(body, k) = 'VARCHAR']) AS strings,
         map_from_entries([
           (k, try_cast(body ->> k AS DOUBLE)) FOR k IN json_keys(body)
           IF json_type(body, k) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(try_cast(body ->> k AS DOUBLE))
         ]) AS numbers
  FROM objects
)
SELECT topic, seq, arrived_at, message_key, value_bytes,
       nullif(strings['symbol'], '') AS symbol, nullif(strings['batch_id'], '') AS batch_id,
       try_cast(regexp_extract(strings['date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
       try_cast(regexp_extract(strings['batch_date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS batch_date,
       try_cast(regexp_extract(strings['timestamp'], '^[\d-]{10}[T ][\d:]{8}(\.\d+)?$') AS TIMESTAMP) AS timestamp,
       try_cast(regexp_extract(strings['ingestion_time2'], '^[\d-]{10}[T ][\d:]{8}(\.\d+)?$') AS TIMESTAMP)
         AS ingestion_time2,
       numbers['open'] AS open, numbers['high'] AS high, numbers['low'] AS low, numbers['close'] AS close,
       numbers['price'] AS price, numbers['change'] AS change, numbers['percent_change'] AS percent_change,
       CASE WHEN numbers['volume'] % 1 = 0 THEN try_cast(numbers['volume'] AS BIGINT) END AS volume,
       CASE WHEN numbers['volumes'] % 1 = 0 THEN try_cast(numbers['volumes'] AS BIGINT) END AS volumes,
       body IS NOT NULL AS is_object,
       CASE WHEN value_bytes = 0 THEN 'empty'
            WHEN text IS NULL THEN 'not_utf8'
            WHEN body IS NULL THEN 'not_json_object'
            WHEN topic = 'bars' AND symbol IS NULL THEN 'no_symbol'
            WHEN topic = 'bars' AND batch_date IS NULL THEN 'bad_batch_date' END AS reason
FROM fields
