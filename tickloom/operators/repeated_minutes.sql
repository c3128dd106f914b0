-- Symbol-minutes occurring more than once among day-clipped candles of all fetches.
SELECT symbol, minute, count(*) AS occurrences
FROM page_candles WHERE minute >= CAST(dt AS TIMESTAMP) AND minute < CAST(dt AS TIMESTAMP) + INTERVAL 1 DAY
GROUP BY symbol, minute HAVING count(*) > 1
