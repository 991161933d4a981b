WITH returns AS (SELECT *, avg(r) OVER (PARTITION BY date) AS m FROM (${closed_bars}) WHERE r IS NOT NULL)
SELECT symbol, count(*) AS observations,
       CASE WHEN min(m) < max(m) THEN regr_slope(r, m) END AS beta,
       CASE WHEN min(m) < max(m) THEN regr_intercept(r, m) END AS alpha,
       CASE WHEN min(m) < max(m) AND min(r) < max(r) THEN regr_r2(r, m) END AS r_squared
FROM returns GROUP BY symbol HAVING count(*) >= 60
