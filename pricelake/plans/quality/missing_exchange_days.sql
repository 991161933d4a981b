WITH bars AS (
  SELECT *, regexp_extract(symbol, '\.([^.]*)$', 1) AS exchange,
         lag(date) OVER (PARTITION BY symbol ORDER BY date) AS previous_date
  FROM (${closed_bars})
)
SELECT symbol, min(d.date) AS gap_start, max(d.date) AS gap_end, count(*) AS missing_days,
       previous_close AS close_before, close AS close_after
FROM bars b JOIN (SELECT DISTINCT exchange, date FROM bars) d
  ON d.exchange = b.exchange AND d.date > b.previous_date AND d.date < b.date
GROUP BY symbol, b.date, previous_close, close
