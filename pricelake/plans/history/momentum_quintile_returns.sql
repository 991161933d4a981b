WITH closes AS (
  SELECT symbol, date_trunc('month', date)::DATE AS month, last(close ORDER BY date) AS close
  FROM (${closed_bars}) GROUP BY 1, 2
), members AS (
  SELECT c.symbol, c.month, c.close / past.close - 1 AS momentum, later.close / c.close - 1 AS following
  FROM closes c
  JOIN closes past ON past.symbol = c.symbol AND past.month = c.month - INTERVAL 3 MONTH
  LEFT JOIN closes later ON later.symbol = c.symbol AND later.month = c.month + INTERVAL 1 MONTH
), ranked AS (
  SELECT *, 5 * (row_number() OVER (w ORDER BY momentum, symbol) - 1) // count(*) OVER w + 1 AS fifth
  FROM members WINDOW w AS (PARTITION BY month)
)
SELECT month, fifth::INTEGER AS quintile, count(*) AS members, avg(momentum) AS mean_momentum,
       count(following) AS held, avg(following) AS next_return
FROM ranked GROUP BY 1, 2
