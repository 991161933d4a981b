SELECT * EXCLUDE (valid_to, is_current) FROM (${bar_revision_history}) WHERE valid_from <= TIMESTAMP '2025-12-16'
QUALIFY version = max(version) OVER (PARTITION BY symbol, date)
