SELECT * FROM (${flatten_quotes}) WHERE message_key IN (SELECT symbol FROM watchlist)
