SELECT * EXCLUDE (seq),
       strftime(batch_date, '%Y') AS year, strftime(batch_date, '%m') AS month, strftime(batch_date, '%d') AS day
FROM (${split_malformed})
