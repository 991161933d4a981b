WITH ticks AS (
  SELECT *, date_trunc('hour', arrived_at) AS arrival_hour, epoch_us(arrived_at) - epoch_us(timestamp) AS lag,
         max(timestamp) OVER (PARTITION BY symbol ORDER BY seq) AS newest
  FROM (${identified_ticks})
)
SELECT arrival_hour, count(*) AS messages, count(*) FILTER (timestamp < newest) AS out_of_order,
       count(*) FILTER (date_trunc('hour', timestamp) <> arrival_hour) AS other_hour,
       list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag,
       list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_lag, max(lag) AS max_lag
FROM ticks GROUP BY arrival_hour
