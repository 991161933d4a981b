SELECT symbol, price, change, percent_change, coalesce(volume, volumes) AS volume, timestamp,
       strftime(arrived_at, '%Y') AS year, strftime(arrived_at, '%m') AS month,
       strftime(arrived_at, '%d') AS day, strftime(arrived_at, '%H') AS hour
FROM (${decoded_messages}) WHERE topic = 'ticks' AND is_object
