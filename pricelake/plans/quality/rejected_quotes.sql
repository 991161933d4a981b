SELECT response_id, symbol, fetched_at, reason FROM (${parsed_quotes}) WHERE reason IS NOT NULL
