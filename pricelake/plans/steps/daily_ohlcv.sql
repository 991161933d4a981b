SELECT symbol, date, daily_open, daily_high, daily_low, daily_volume, daily_close, daily_change, count(*) AS row_count
FROM (${daily_metrics}) WHERE symbol IS NOT NULL AND date IS NOT NULL GROUP BY ALL
