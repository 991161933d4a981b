SELECT topic, seq, arrived_at, reason, value_bytes FROM (${decoded_messages}) WHERE reason IS NOT NULL
