WITH RECURSIVE edges AS (
  SELECT symbol, peer FROM (${return_correlations}) WHERE correlation >= 0.8
), reach AS (
  SELECT DISTINCT symbol, symbol AS member FROM (${closed_bars})
  UNION
  SELECT reach.symbol, peer FROM reach JOIN edges ON edges.symbol = member
)
SELECT symbol, min(member) AS cluster, count(*) AS cluster_size,
       (SELECT count(*) FROM edges WHERE edges.symbol = reach.symbol) AS links
FROM reach GROUP BY symbol
