WITH minutes AS (
  SELECT floor(epoch_us(timestamp) / 60e6)::BIGINT AS slot, count(*) AS ticks FROM price_ticks GROUP BY ALL
), silences AS (
  SELECT slot + 1 AS opens, lead(slot) OVER (ORDER BY slot) AS closes, closes - opens AS silent_minutes
  FROM minutes QUALIFY silent_minutes BETWEEN 1 AND 1439
), days AS (
  SELECT opens, closes, silent_minutes, shift,
         sum(if(slot - shift < opens, ticks, 0)) AS earlier, sum(if(slot - shift >= closes, ticks, 0)) AS later,
         sum(ticks) - earlier - later AS during
  FROM silences, generate_series(-7 * 1440, 7 * 1440, 1440) shifts(shift), minutes
  WHERE slot - shift BETWEEN opens - 15 AND closes + 14
  GROUP BY opens, closes, silent_minutes, shift
), estimates AS (
  SELECT opens, closes, silent_minutes,
         max(silent_minutes * least(earlier, later) / 15) FILTER (shift = 0) AS by_context,
         median(during) FILTER (shift <> 0 AND earlier > 0 AND later > 0) AS usual
  FROM days GROUP BY opens, closes, silent_minutes
)
SELECT make_timestamp(opens * 60000000) AS outage_start, make_timestamp(closes * 60000000) AS outage_end,
       silent_minutes, least(by_context, coalesce(usual, if(silent_minutes <= 30, by_context, 0))) AS expected_ticks
FROM estimates WHERE expected_ticks >= 50
