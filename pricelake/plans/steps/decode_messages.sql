SELECT seq, message_key, symbol, price, change, percent_change, coalesce(volume, volumes) AS volume, timestamp, reason
FROM (${decoded_messages}) WHERE topic = 'ticks'
