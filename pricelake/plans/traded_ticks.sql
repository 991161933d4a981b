-- Ticks with a finite positive price; null or negative volume is 0.
SELECT seq, symbol, price, greatest(volume, 0) AS volume,
       make_timestamp(epoch_us(t.timestamp)) AS timestamp, make_timestamp(epoch_us(t.timestamp))::DATE AS date
FROM price_ticks t WHERE isfinite(price) AND price > 0
