SELECT path, folder_date, date, symbol, open, high, low, close, volume, ingestion_time2, batch_id, batch_date
FROM (${raw_lines}) WHERE zone = 'historical' AND NOT damaged
