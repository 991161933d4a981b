SELECT * EXCLUDE (o, h, l, c),
       first_value(o) OVER w AS daily_open, max(h) OVER w AS daily_high, min(l) OVER w AS daily_low,
       (sum(volume) OVER w)::BIGINT AS daily_volume, last_value(c) OVER w AS daily_close,
       (daily_close - daily_open) / nullif(daily_open, 0) * 100 AS daily_change
FROM (
  SELECT *, CASE WHEN isfinite(open) THEN open END AS o, CASE WHEN isfinite(high) THEN high END AS h,
         CASE WHEN isfinite(low) THEN low END AS l, CASE WHEN isfinite(close) THEN close END AS c
  FROM (SELECT * REPLACE (make_timestamp(epoch_us(ingestion_time2)) AS ingestion_time2) FROM landed_bars)
)
WINDOW w AS (
  PARTITION BY symbol, date ORDER BY ingestion_time2 NULLS FIRST, o NULLS FIRST, c NULLS FIRST
  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
