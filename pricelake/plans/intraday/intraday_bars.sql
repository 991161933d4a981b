SELECT minutes, symbol, time_bucket(to_minutes(minutes), timestamp) AS bar_start,
       first(price ORDER BY timestamp, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY timestamp, seq) AS close, sum(t.volume)::BIGINT AS volume, count(*) AS tick_count,
       sum(price * t.volume) / nullif(sum(t.volume), 0) AS vwap
FROM (SELECT *, unnest([1, 5, 60]) AS minutes FROM (${traded_ticks})) t GROUP BY 1, 2, 3
