WITH runs (date, run_time) AS (
  VALUES (DATE '2025-12-22', TIMESTAMP '2026-01-06 06:30:00'), (DATE '2025-12-23', TIMESTAMP '2026-01-07 06:30:00')
), bars AS (
  SELECT run_time::DATE AS run_date, b.*, run_time AS ingestion_time2,
         strftime(run_time, '%Y%m%d%H%M%S') AS batch_id, run_time::DATE AS batch_date
  FROM (${filter_watchlist}) b JOIN runs USING (date)
  -- The bar consumer sets a message with an empty symbol aside.
  WHERE symbol <> ''
)
${with_first_close_metrics}
