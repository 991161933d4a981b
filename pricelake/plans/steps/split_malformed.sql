SELECT seq, date, symbol, open, high, low, close, volume, ingestion_time2, batch_id, batch_date
FROM (${decoded_messages}) WHERE topic = 'bars' AND reason IS NULL
