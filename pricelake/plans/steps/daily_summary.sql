WITH bars AS (SELECT NULL::DATE AS run_date, * FROM landed_bars)
SELECT symbol, date, daily_open, daily_high, daily_low, daily_volume, daily_close, daily_change
FROM (${with_first_close_metrics})
