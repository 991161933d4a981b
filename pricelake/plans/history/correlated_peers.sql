SELECT symbol, peer, (row_number() OVER w)::INTEGER AS position, correlation, common_days
FROM (${return_correlations}) WINDOW w AS (PARTITION BY symbol ORDER BY round(correlation, 13) DESC, peer)
QUALIFY row_number() OVER w <= 5
