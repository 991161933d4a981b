WITH falls AS (
  SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY date) AS peak, 1 - close / peak AS drawdown
  FROM (${closed_bars})
), spells AS (
  SELECT *, n - max(n) FILTER (drawdown = 0) OVER (PARTITION BY symbol ORDER BY date) AS underwater FROM falls
), troughs AS (
  SELECT *, CASE WHEN drawdown > 0 THEN date END AS trough_date,
         max(underwater) OVER (PARTITION BY symbol) AS longest_underwater
  FROM spells QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, date) = 1
)
SELECT symbol, drawdown AS max_drawdown,
       (SELECT max(date) FROM falls f WHERE f.symbol = t.symbol AND f.date < trough_date AND f.close = t.peak)
         AS peak_date,
       trough_date,
       (SELECT min(date) FROM falls f WHERE f.symbol = t.symbol AND f.date > trough_date AND f.close >= t.peak)
         AS recovery_date,
       longest_underwater
FROM troughs t
