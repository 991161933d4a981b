SELECT *, count(*) OVER () AS record_count FROM (${daily_summary})
ORDER BY date DESC NULLS LAST, symbol NULLS LAST LIMIT 5
