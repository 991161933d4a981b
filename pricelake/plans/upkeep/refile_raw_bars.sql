WITH placed AS (
  SELECT * EXCLUDE (path, folder_date), folder_date AS found_under,
         coalesce(batch_date, min(folder_date) OVER same_row) AS belongs_under
  FROM (${read_raw_bars}) WHERE folder_date IS NOT NULL
  WINDOW same_row AS (PARTITION BY date, symbol, open, high, low, close, volume, ingestion_time2, batch_id, batch_date)
)
SELECT belongs_under AS folder_date, * EXCLUDE (found_under, belongs_under),
       count(*) AS copies, count(*) FILTER (found_under <> belongs_under) AS misfiled_copies
FROM placed GROUP BY ALL
