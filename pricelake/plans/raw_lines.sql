-- The data lines of both raw zones, with fields bound by each file's header and typed.
WITH files AS (
  SELECT zone, path, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n|\r$') AS lines,
         string_split(lines[1], ',') AS names
  FROM (SELECT 'historical' AS zone, * FROM raw_bar_files UNION ALL SELECT 'realtime', * FROM raw_tick_files)
), split AS (
  SELECT zone, path, names, [
    CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END
    FOR x IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1)
  ] AS cells
  FROM (SELECT zone, path, names, unnest(lines[2:]) AS line FROM files) WHERE line <> ''
), bound AS (
  SELECT zone, path, len(cells) <> len(names) AS damaged,
         map_from_entries([(p[1], p[2]) FOR p IN list_zip(names, cells, true) IF p[2] <> '']) AS f,
         map_from_entries([
           (p[1], try_cast(p[2] AS DOUBLE)) FOR p IN list_zip(names, cells, true) IF isfinite(try_cast(p[2] AS DOUBLE))
         ]) AS numbers
  FROM split
)
SELECT zone, path, damaged,
       try_strptime(regexp_extract(path, 'year=\d+/month=\d+/day=\d+/'), 'year=%Y/month=%m/day=%d/')::DATE
         AS folder_date,
       try_cast(regexp_extract(f['date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS date, f['symbol'] AS symbol,
       numbers['open'] AS open, numbers['high'] AS high, numbers['low'] AS low, numbers['close'] AS close,
       CASE WHEN numbers['volume'] % 1 = 0 THEN try_cast(numbers['volume'] AS BIGINT) END AS volume,
       try_cast(regexp_extract(f['ingestion_time2'], '^[\d-]{10}[T ][\d:]{8}(\.\d+)?$') AS TIMESTAMP)
         AS ingestion_time2,
       f['batch_id'] AS batch_id,
       try_cast(regexp_extract(f['batch_date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS batch_date,
       numbers['price'] AS price, numbers['change'] AS change, numbers['percent_change'] AS percent_change,
       CASE WHEN numbers['volumes'] % 1 = 0 THEN try_cast(numbers['volumes'] AS BIGINT) END AS volumes,
       try_cast(regexp_extract(f['timestamp'], '^[\d-]{10}[T ][\d:]{8}(\.\d+)?$') AS TIMESTAMP) AS timestamp
FROM bound
