WITH moves AS (
  SELECT t.symbol, t.date, CASE WHEN price > b.close THEN 'up' ELSE 'down' END AS direction, seq, timestamp, price,
         b.close AS previous_close, (price - b.close) / b.close * 100 AS move_percent
  FROM (${traded_ticks}) t ASOF JOIN (${closed_bars}) b ON t.symbol = b.symbol AND t.date > b.date
)
SELECT * FROM moves WHERE abs(move_percent) >= 3 QUALIFY seq = min(seq) OVER (PARTITION BY symbol, date, direction)
