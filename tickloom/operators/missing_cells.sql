-- Active symbol-days of 2026-09-10 to 2026-09-20 without clean candles.
SELECT a.symbol, CAST(d.dt AS DATE) AS dt
FROM (SELECT symbol FROM active_symbols WHERE active) a
CROSS JOIN generate_series(DATE '2026-09-10', DATE '2026-09-20', INTERVAL 1 DAY) d(dt)
WHERE NOT EXISTS (SELECT 1 FROM clean_candles c WHERE c.symbol = a.symbol AND c.dt = CAST(d.dt AS DATE))
