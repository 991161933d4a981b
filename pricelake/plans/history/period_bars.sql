SELECT *, (close - open) / nullif(open, 0) * 100 AS change_percent FROM (
  SELECT period, symbol, date_trunc(period, date)::DATE AS period_start, first(open ORDER BY date) AS open,
         max(high) AS high, min(low) AS low, last(close ORDER BY date) AS close,
         sum(volume)::BIGINT AS volume, count(*) AS trading_days
  FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS period FROM (${closed_bars})) GROUP BY 1, 2, 3
)
