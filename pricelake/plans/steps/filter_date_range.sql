SELECT * FROM (${normalize_history}) WHERE year(date) = 2025
