SELECT * FROM (${normalize_history}) WHERE symbol IN (SELECT symbol FROM watchlist)
