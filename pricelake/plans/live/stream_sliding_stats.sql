SELECT symbol, time_bucket(INTERVAL 5 MINUTE, timestamp) - to_minutes(back) AS window_start, count(*) AS tick_count,
       avg(price) AS mean_price, min(price) AS low_price, max(price) AS high_price,
       (high_price - low_price) / low_price * 100 AS range_percent
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM (${identified_ticks}) WHERE price > 0) GROUP BY 1, 2
