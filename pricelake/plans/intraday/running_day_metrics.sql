SELECT seq, symbol, timestamp, price, first_value(price) OVER w AS day_open,
       max(price) OVER w AS running_high, min(price) OVER w AS running_low,
       (sum(volume) OVER w)::BIGINT AS running_volume,
       sum(price * volume) OVER w / nullif(running_volume, 0) AS running_vwap,
       (price - day_open) / day_open * 100 AS change_percent
FROM (${traded_ticks}) WINDOW w AS (PARTITION BY symbol, date ORDER BY timestamp, seq)
