SELECT symbol, date, count(*) AS tick_count, min(price) AS tick_low, max(price) AS tick_high,
       last(price ORDER BY timestamp, seq) AS tick_close, close AS bar_close,
       (tick_close - close) / close * 100 AS close_gap_percent,
       CASE WHEN close IS NOT NULL THEN count(*) FILTER (price > high OR price < low) END AS ticks_outside
FROM (${traded_ticks}) LEFT JOIN (${closed_bars}) USING (symbol, date)
GROUP BY symbol, date, close
