SELECT count(*) AS record_count FROM landed_bars
