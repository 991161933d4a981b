SELECT * FROM (${read_raw_bars}) WHERE folder_date = DATE '2025-12-16'
