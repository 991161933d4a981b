WITH stepped AS (
  SELECT *, nullif(sign(price - lag(price) OVER (PARTITION BY symbol, date ORDER BY timestamp, seq)), 0) AS step
  FROM (${traded_ticks})
), sided AS (
  SELECT *, last_value(step IGNORE NULLS) OVER (PARTITION BY symbol, date ORDER BY timestamp, seq) AS side FROM stepped
)
SELECT symbol, date_trunc('hour', timestamp) AS hour_start,
       coalesce(sum(volume) FILTER (side > 0), 0)::BIGINT AS buy_volume,
       coalesce(sum(volume) FILTER (side < 0), 0)::BIGINT AS sell_volume,
       coalesce(sum(volume) FILTER (side IS NULL), 0)::BIGINT AS unsigned_volume,
       (buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0) AS imbalance
FROM sided GROUP BY 1, 2
