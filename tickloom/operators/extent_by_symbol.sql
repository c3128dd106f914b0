-- Minute count and first and last minute per symbol of the clean candles.
SELECT symbol, count(*) AS minutes, min(minute) AS first_minute, max(minute) AS last_minute
FROM clean_candles GROUP BY symbol
