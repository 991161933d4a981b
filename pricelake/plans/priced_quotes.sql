-- Quote responses with a positive price and a volume.
SELECT response_id, symbol, fetched_at, fetched_at::DATE AS date, price, volumes AS volume
FROM (${parsed_quotes}) WHERE isfinite(price) AND price > 0 AND volumes IS NOT NULL
