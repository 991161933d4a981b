SELECT symbol, date, run_date, count(*) OVER same_day AS runs,
       daily_open, daily_high, daily_low, daily_volume, daily_close, daily_change
FROM (${catch_up_processed_zone}) WHERE symbol IS NOT NULL AND date IS NOT NULL
WINDOW same_day AS (PARTITION BY symbol, date) QUALIFY run_date = max(run_date) OVER same_day
