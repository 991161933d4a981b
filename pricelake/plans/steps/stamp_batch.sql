SELECT *, TIMESTAMP '2026-01-06 06:30:00' AS ingestion_time2, '20260106063000' AS batch_id,
       DATE '2026-01-06' AS batch_date
FROM (${normalize_history})
