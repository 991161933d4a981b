WITH bars AS (${closed_bars}), factors AS (
  SELECT *, coalesce((
    SELECT product(s.stock_splits) FROM bars s
    WHERE s.symbol = b.symbol AND isfinite(s.stock_splits) AND s.stock_splits > 0
      AND s.date > b.date AND s.date > b.fetched_at::DATE
  ), 1) AS split_factor
  FROM bars b
)
SELECT symbol, date, split_factor, open / split_factor AS adjusted_open, high / split_factor AS adjusted_high,
       low / split_factor AS adjusted_low, close / split_factor AS adjusted_close,
       volume * split_factor AS adjusted_volume
FROM factors
