-- Tick messages that have a symbol and a time.
SELECT * FROM (${decoded_messages}) WHERE topic = 'ticks' AND symbol IS NOT NULL AND timestamp IS NOT NULL
