SELECT batch_date, sum(copies)::BIGINT AS record_count, count(*) AS distinct_rows,
       count(DISTINCT (symbol, date)) AS distinct_bars, max(copies) AS max_copies,
       coalesce(sum(volume * copies), 0)::BIGINT AS landed_volume, coalesce(sum(volume), 0)::BIGINT AS distinct_volume,
       landed_volume / nullif(distinct_volume, 0) AS inflation
FROM (SELECT *, count(*) AS copies FROM landed_bars GROUP BY ALL) GROUP BY batch_date
