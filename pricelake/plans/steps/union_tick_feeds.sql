SELECT * EXCLUDE (seq) FROM (${tick_change})
UNION ALL
SELECT * EXCLUDE (message_key) FROM (${flatten_quotes})
