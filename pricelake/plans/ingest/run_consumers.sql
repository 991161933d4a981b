-- Every backlog of these tables fits in one batch.
WITH messages AS (
  SELECT topic, seq, reason,
         CASE WHEN seq <= max(seq) FILTER (arrived_at < TIMESTAMP '2025-12-31') OVER whole THEN 1
              WHEN seq <= max(seq) FILTER (arrived_at < TIMESTAMP '2026-01-02') OVER whole THEN 2
              ELSE 3 END AS first_run,
         topic = 'bars' AND first_run = 1 AS is_skipped
  FROM (${decoded_messages}) WINDOW whole AS (PARTITION BY topic)
), runs AS (
  SELECT topic, unnest([1, 2, 3]) AS run FROM (VALUES ('bars'), ('ticks')) topics(topic)
)
SELECT runs.topic, run,
       count(*) FILTER (first_run = run AND is_skipped) AS skipped,
       count(*) FILTER (first_run = run AND NOT is_skipped) AS consumed,
       count(*) FILTER (first_run = run AND NOT is_skipped AND reason IS NULL) AS written,
       consumed - written AS rejected, max(seq) AS end_seq, consumed AS largest_batch, 5000000::BIGINT AS batch_limit
FROM runs LEFT JOIN messages ON messages.topic = runs.topic AND first_run <= run
GROUP BY runs.topic, run
