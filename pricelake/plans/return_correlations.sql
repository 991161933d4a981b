-- The correlation of every ordered pair of symbols that has one.
WITH returns AS (SELECT symbol, date, r FROM (${closed_bars}) WHERE r IS NOT NULL)
SELECT a.symbol, b.symbol AS peer, corr(a.r, b.r) AS correlation, count(*) AS common_days
FROM returns a JOIN returns b ON a.date = b.date AND a.symbol <> b.symbol
GROUP BY ALL HAVING count(*) >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
