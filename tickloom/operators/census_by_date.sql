-- Dates of the raw candles with distinct symbols and rows.
SELECT dt, count(DISTINCT symbol) AS symbols, count(*) AS rows FROM raw_candles GROUP BY dt
