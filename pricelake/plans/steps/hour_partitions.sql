SELECT *, strftime(timestamp, '%Y') AS year, strftime(timestamp, '%m') AS month,
       strftime(timestamp, '%d') AS day, strftime(timestamp, '%H') AS hour
FROM (SELECT * REPLACE (make_timestamp(epoch_us(timestamp)) AS timestamp) FROM price_ticks)
