WITH bars AS (SELECT folder_date AS run_date, * EXCLUDE (path, folder_date) FROM (${read_raw_day}))
${with_first_close_metrics}
