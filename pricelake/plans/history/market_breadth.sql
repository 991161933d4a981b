SELECT *, (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS advance_decline_line FROM (
  SELECT date, count(*) FILTER (close > previous_close) AS advancers,
         count(*) FILTER (close < previous_close) AS decliners, count(*) FILTER (close = previous_close) AS unchanged,
         coalesce(sum(volume) FILTER (close > previous_close AND volume > 0), 0)::BIGINT AS advancing_volume,
         coalesce(sum(volume) FILTER (close < previous_close AND volume > 0), 0)::BIGINT AS declining_volume
  FROM (${closed_bars}) WHERE n > 1 GROUP BY date
)
