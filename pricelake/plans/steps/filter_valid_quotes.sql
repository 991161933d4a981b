SELECT response_id, symbol, payload, fetched_at FROM (${parsed_quotes}) WHERE reason IS NULL
