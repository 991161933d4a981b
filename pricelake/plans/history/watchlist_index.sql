SELECT *, 100 * product(1 + index_return) OVER (ORDER BY date) AS index_level FROM (
  SELECT date, count(r) AS members, coalesce(avg(r), 0) AS index_return, stddev_samp(r) AS dispersion
  FROM (${closed_bars}) WHERE symbol IN (SELECT symbol FROM watchlist) GROUP BY date
)
