SELECT timestamp::DATE AS event_date, symbol, price, change, percent_change,
       coalesce(volume, volumes) AS volume, timestamp, count(*) AS copies
FROM (${raw_lines})
WHERE zone = 'realtime' AND NOT damaged AND symbol IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
