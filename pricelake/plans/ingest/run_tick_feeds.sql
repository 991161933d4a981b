SELECT strftime(timestamp, '%Y') AS year, strftime(timestamp, '%m') AS month,
       strftime(timestamp, '%d') AS day, strftime(timestamp, '%H') AS hour, symbol,
       count(*) AS tick_count, count(volume) AS with_volume,
       min(price) AS low_price, max(price) AS high_price, max(timestamp) AS last_time
FROM ((${publish_price_ticks}) UNION ALL (${publish_vendor_quotes}))
GROUP BY ALL
