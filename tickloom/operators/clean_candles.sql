-- Clean candles: newest fetch per symbol-day, clipped to the day, earliest (page, pos) per symbol and minute.
SELECT symbol, minute, dt, open_time, trades, open, high, low, close, volume, quote_volume, taker_base, taker_quote
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, open_time ORDER BY page, pos) AS rn
      FROM page_candles c
      WHERE fetched_at = (SELECT max(fetched_at) FROM candle_pages p WHERE p.symbol = c.symbol AND p.dt = c.dt)
        AND minute >= CAST(dt AS TIMESTAMP) AND minute < CAST(dt AS TIMESTAMP) + INTERVAL 1 DAY)
WHERE rn = 1
