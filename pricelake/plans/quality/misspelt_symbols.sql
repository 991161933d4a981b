SELECT upper(regexp_replace(symbol, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS watched_symbol,
       symbol, count(*) AS row_count
FROM (SELECT symbol FROM landed_bars UNION ALL SELECT symbol FROM price_ticks)
WHERE symbol NOT IN (SELECT symbol FROM watchlist) AND watched_symbol IN (SELECT symbol FROM watchlist)
GROUP BY ALL
