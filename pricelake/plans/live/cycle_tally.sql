SELECT date_trunc('minute', fetched_at) AS cycle_start, count(*) - count(reason) AS successful, count(reason) AS failed
FROM (${parsed_quotes}) GROUP BY 1
