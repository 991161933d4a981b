-- Quote responses with their typed fields, and the reason if they give no tick.
WITH objects AS (
  SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END AS body,
         body -> 'Global Quote' AS envelope
  FROM quote_payloads
), texts AS (
  SELECT *, [
    CASE WHEN json_type(envelope, k) = 'VARCHAR' THEN envelope ->> k END
    FOR k IN ['/01. symbol', '/05. price', '/09. change', '/10. change percent', '/06. volume']
  ] AS f
  FROM objects
)
SELECT response_id, symbol, payload, make_timestamp(epoch_us(texts.fetched_at)) AS fetched_at, f[1] AS quoted_symbol,
       try_cast(f[2] AS DOUBLE) AS price, try_cast(f[3] AS DOUBLE) AS change,
       try_cast(trim(f[4], '%') AS DOUBLE) AS percent_change,
       try_cast(regexp_extract(f[5], '^\s*[+-]?\d+\s*$') AS BIGINT) AS volumes,
       CASE WHEN coalesce(payload, '') = '' THEN 'no_response'
            WHEN body IS NULL THEN 'bad_json'
            WHEN json_type(envelope) IS DISTINCT FROM 'OBJECT' THEN 'no_envelope'
            WHEN list_count(f) < 5 THEN 'missing_field'
            WHEN (isfinite(price) AND isfinite(change) AND isfinite(percent_change)) IS NOT TRUE OR volumes IS NULL
              THEN 'not_a_number' END AS reason
FROM texts
