SELECT strftime(arrived_at, '%Y') AS year, strftime(arrived_at, '%m') AS month,
       strftime(arrived_at, '%d') AS day, strftime(arrived_at, '%H') AS hour,
       count(*) AS consumed, count(*) FILTER (is_object) AS written, count(reason) AS rejected,
       count(volume) AS price_feed, count(volumes) FILTER (volume IS NULL) AS vendor_feed,
       sum(value_bytes)::BIGINT AS value_bytes
FROM (${decoded_messages}) WHERE topic = 'ticks' GROUP BY ALL
