SELECT coalesce(message_key, '') AS symbol, count(*) - count(reason) AS successful, count(reason) AS failed
FROM (${decoded_messages}) WHERE topic = 'bars' GROUP BY 1
