-- Per summarised symbol-day: missing minutes, minutes repeated within the newest fetch, candles breaking invariants.
SELECT s.symbol, s.dt, s.rows, s.expected, CAST(greatest(s.missing, 0) AS BIGINT) AS missing_minutes,
       CAST(coalesce(r.repeated_minutes, 0) AS BIGINT) AS repeated_minutes,
       CAST(coalesce(b.broken_candles, 0) AS BIGINT) AS broken_candles,
       greatest(s.missing, 0) = 0 AND coalesce(r.repeated_minutes, 0) = 0 AND coalesce(b.broken_candles, 0) = 0
         AS passed
FROM day_summary s
LEFT JOIN (SELECT symbol, dt, count(*) AS repeated_minutes
           FROM (SELECT symbol, dt, minute FROM page_candles c
                 WHERE fetched_at = (SELECT max(fetched_at) FROM candle_pages p WHERE p.symbol = c.symbol AND p.dt = c.dt)
                   AND minute >= CAST(dt AS TIMESTAMP) AND minute < CAST(dt AS TIMESTAMP) + INTERVAL 1 DAY
                 GROUP BY symbol, dt, minute HAVING count(*) > 1)
           GROUP BY symbol, dt) r ON r.symbol = s.symbol AND r.dt = s.dt
LEFT JOIN (SELECT c.symbol, c.dt, count(DISTINCT c.minute) AS broken_candles
           FROM raw_candles c JOIN (SELECT DISTINCT symbol, minute FROM broken_invariants) x
             ON x.symbol = c.symbol AND x.minute = c.minute
           GROUP BY c.symbol, c.dt) b ON b.symbol = s.symbol AND b.dt = s.dt
