-- Per active symbol and date of 2026-09-14 to 2026-09-21: rows, expected minutes and completeness (as of 2026-09-20 09:30).
SELECT symbol, dt, rows, expected, first_minute, last_minute, rows = expected AS complete, expected - rows AS missing
FROM (SELECT a.symbol, CAST(d.dt AS DATE) AS dt, coalesce(c.rows, 0) AS rows,
             CAST(CASE WHEN CAST(d.dt AS DATE) < DATE '2026-09-20' THEN 1440
                       WHEN CAST(d.dt AS DATE) = DATE '2026-09-20' THEN 570 ELSE 0 END AS INTEGER) AS expected,
             c.first_minute, c.last_minute
      FROM (SELECT symbol FROM active_symbols WHERE active) a
      CROSS JOIN generate_series(DATE '2026-09-14', DATE '2026-09-21', INTERVAL 1 DAY) d(dt)
      LEFT JOIN (SELECT symbol, dt, count(*) AS rows, min(minute) AS first_minute, max(minute) AS last_minute
                 FROM clean_candles GROUP BY symbol, dt) c ON c.symbol = a.symbol AND c.dt = CAST(d.dt AS DATE))
