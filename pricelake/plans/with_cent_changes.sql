-- The ticks of the enclosing statement's `paired` with their changes against `previous`, worked out in cents.
SELECT seq, symbol, price, step / 100.0::DOUBLE AS change,
       (sign(step) * sign(base) * ((20000 * abs(step) + abs(base)) // nullif(2 * abs(base), 0))) / 100.0::DOUBLE
         AS percent_change,
       volume, make_timestamp(epoch_us(timestamp)) AS timestamp
FROM (
  SELECT *, (try_cast(previous::VARCHAR AS DECIMAL(30, 2)) * 100)::HUGEINT AS base,
         (try_cast(price::VARCHAR AS DECIMAL(30, 2)) * 100)::HUGEINT - base AS step
  FROM paired
)
