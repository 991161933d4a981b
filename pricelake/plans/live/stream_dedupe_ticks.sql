SELECT DISTINCT symbol, price, change, percent_change, coalesce(volume, volumes) AS volume, timestamp
FROM (${identified_ticks})
