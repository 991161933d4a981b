SELECT response_id, q.symbol, fetched_at, q.price AS quote_price,
       count(t.price) AS tick_count, min(t.price) AS tick_low, max(t.price) AS tick_high,
       CASE WHEN tick_count = 0 THEN 'no_ticks'
            WHEN q.price BETWEEN tick_low AND tick_high THEN 'inside' ELSE 'outside' END AS status
FROM (${priced_quotes}) q LEFT JOIN (${traded_ticks}) t
  ON q.symbol = t.symbol AND t.timestamp > fetched_at - INTERVAL 60 SECOND AND t.timestamp <= fetched_at
GROUP BY 1, 2, 3, 4
