WITH symbols AS (
  SELECT symbol, count(*) AS observations, 252 * avg(r) AS annual_return,
         stddev_samp(r) * sqrt(252) AS annual_volatility,
         list(r ORDER BY r)[:(count(*) + 19) // 20] AS tail
  FROM (${closed_bars}) WHERE r IS NOT NULL GROUP BY symbol HAVING count(*) >= 20
)
SELECT * EXCLUDE (tail), annual_return / nullif(annual_volatility, 0) AS sharpe,
       -tail[-1] AS value_at_risk, -list_avg(tail) AS expected_shortfall
FROM symbols
