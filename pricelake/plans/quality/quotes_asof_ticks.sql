WITH ticks AS (SELECT * FROM (${traded_ticks}) QUALIFY seq = max(seq) OVER (PARTITION BY symbol, timestamp))
SELECT response_id, q.symbol, fetched_at, q.price AS quote_price, t.seq AS tick_seq, t.price AS tick_price,
       epoch_us(fetched_at) - epoch_us(t.timestamp) AS age_micros, (q.price - t.price) / t.price * 100 AS gap_percent
FROM (${priced_quotes}) q ASOF LEFT JOIN ticks t ON q.symbol = t.symbol AND q.fetched_at >= t.timestamp
