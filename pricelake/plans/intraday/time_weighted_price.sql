WITH spans AS (
  SELECT *, lead(timestamp) OVER (PARTITION BY symbol, date ORDER BY timestamp, seq) AS until FROM (${traded_ticks})
), hours AS (
  SELECT *, unnest(generate_series(date_trunc('hour', timestamp), until, INTERVAL 1 HOUR)) AS hour_start FROM spans
), parts AS (
  SELECT *, epoch_us(least(until, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(timestamp, hour_start)) AS micros
  FROM hours
)
SELECT symbol, hour_start, sum(micros)::BIGINT AS covered_micros, sum(price * micros) / covered_micros AS twap
FROM parts WHERE micros > 0 GROUP BY symbol, hour_start
