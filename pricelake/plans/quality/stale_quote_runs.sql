WITH islands AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at, response_id)
          - row_number() OVER (PARTITION BY symbol, date, price, volume ORDER BY fetched_at, response_id) AS island
  FROM (${priced_quotes})
)
SELECT symbol, min(fetched_at) AS run_start, max(fetched_at) AS run_end, count(*) AS quotes, price, volume
FROM islands GROUP BY symbol, date, price, volume, island HAVING run_end >= run_start + INTERVAL 5 MINUTE
