SELECT date, symbol, open, high, low, close, volume,
       TIMESTAMP '2026-01-06 06:30:00' AS ingestion_time2, '20260106063000' AS batch_id,
       DATE '2026-01-06' AS batch_date,
       (close - open) / nullif(open, 0) * 100 AS daily_change
FROM (${latest_history}) WHERE year(date) = 2025 AND symbol IN (SELECT symbol FROM watchlist)
