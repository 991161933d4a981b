SELECT DATE '2026-01-06' AS run_date, * FROM (${daily_metrics})
