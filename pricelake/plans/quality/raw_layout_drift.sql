WITH files AS (
  SELECT 'historical' AS zone, * FROM raw_bar_files UNION ALL SELECT 'realtime', * FROM raw_tick_files
), counts AS (
  SELECT zone, path, count(*) AS lines, count(*) FILTER (damaged) AS damaged FROM (${raw_lines}) GROUP BY ALL
)
SELECT zone, regexp_split_to_array(content, '\r?\n')[1] AS header, count(*) AS files,
       coalesce(sum(lines), 0)::BIGINT AS data_lines, coalesce(sum(damaged), 0)::BIGINT AS damaged_lines,
       count(*) - count(lines) AS files_without_data, sum(strlen(content))::BIGINT AS total_bytes,
       make_timestamp(min(epoch_us(written_at))) AS first_written,
       make_timestamp(max(epoch_us(written_at))) AS last_written
FROM files LEFT JOIN counts USING (zone, path) GROUP BY ALL
