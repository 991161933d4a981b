SELECT symbol, date, first(price ORDER BY timestamp, seq) AS daily_open, max(price) AS daily_high,
       min(price) AS daily_low,
       sum(volume)::BIGINT AS daily_volume, last(price ORDER BY timestamp, seq) AS daily_close,
       (daily_close - daily_open) / daily_open * 100 AS daily_change, count(*) AS tick_count
FROM (${traded_ticks}) GROUP BY symbol, date
