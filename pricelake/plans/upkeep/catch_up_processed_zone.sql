WITH bars AS (SELECT folder_date AS run_date, * FROM (${read_raw_bars}) WHERE folder_date IS NOT NULL)
SELECT run_date, symbol, date, count(*) AS row_count,
       daily_open, daily_high, daily_low, daily_volume, daily_close, daily_change
FROM (${with_first_close_metrics}) GROUP BY ALL
