WITH pauses AS (
  SELECT symbol, seq, epoch_us(timestamp) AS micros,
         micros - lag(micros) OVER (PARTITION BY symbol ORDER BY timestamp, seq) AS pause
  FROM price_ticks
), numbered AS (
  SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY symbol ORDER BY micros, seq) AS number FROM pauses
)
SELECT symbol, make_timestamp(min(micros)) AS session_start, make_timestamp(max(micros)) AS session_end,
       count(*) AS tick_count, first(pause ORDER BY micros, seq) AS silence_before_micros
FROM numbered GROUP BY symbol, number
