SELECT q.symbol AS message_key, quoted_symbol AS symbol, price, change, percent_change, volumes, fetched_at AS timestamp
FROM (${parsed_quotes}) q WHERE reason IS NULL
