-- Raw candles with integer date and minute-of-day keys.
SELECT symbol, minute, close, CAST(strftime(dt, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(hour(minute) * 60 + minute(minute) AS INTEGER) AS minute_key
FROM raw_candles
