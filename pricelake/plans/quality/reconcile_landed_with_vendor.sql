WITH ours AS (
  SELECT * FROM (${keyed_bars})
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY ingestion_time2 DESC, close DESC, volume DESC) = 1
), compared AS (
  SELECT date, abs(l.close - v.close) AS gap,
         CASE WHEN v.symbol IS NULL THEN 'landed' WHEN l.symbol IS NULL THEN 'vendor'
              WHEN l.close IS NOT DISTINCT FROM v.close AND l.volume IS NOT DISTINCT FROM v.volume THEN 'same'
              ELSE 'other' END AS status
  FROM ours l FULL JOIN (${latest_history}) v USING (symbol, date)
)
SELECT date, count(*) FILTER (status = 'same') AS matching, count(*) FILTER (status = 'other') AS differing,
       count(*) FILTER (status = 'landed') AS only_landed, count(*) FILTER (status = 'vendor') AS only_vendor,
       max(gap) AS max_close_gap
FROM compared GROUP BY date
