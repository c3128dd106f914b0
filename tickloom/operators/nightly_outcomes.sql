-- Per nightly run and earlier date: held, incomplete or loaded, from the pages fetched by then.
SELECT run_at, dt,
       CASE WHEN run_at > first_complete THEN 'held' WHEN run_at = first_complete THEN 'loaded' ELSE 'incomplete' END AS outcome,
       CASE WHEN run_at = first_complete THEN held_rows ELSE 0 END AS rows
FROM (SELECT *, min(run_at) FILTER (WHERE complete) OVER (PARTITION BY dt) AS first_complete
      FROM (SELECT m.run_at, m.dt, coalesce(r.symbols > 0 AND count(*) FILTER (WHERE m.needed AND m.minutes >= 1426) = r.symbols, false) AS complete,
                   sum(m.minutes) FILTER (WHERE m.needed) AS held_rows
            FROM (SELECT run_at, c.dt, c.symbol, count(DISTINCT open_time) AS minutes,
                         bool_or((c.dt, c.symbol) IN (SELECT (snapshot_date, symbol) FROM traded_listings)) AS needed
                  FROM (SELECT TIMESTAMP '2026-09-15 01:30:00' + i * INTERVAL 1 DAY AS run_at FROM range(7) t(i)) n
                  JOIN page_candles c ON c.fetched_at <= run_at AND c.dt < CAST(run_at AS DATE)
                  JOIN (SELECT symbol, dt, fetched_at, lead(fetched_at) OVER (PARTITION BY symbol, dt ORDER BY fetched_at) AS next_fetch
                        FROM (SELECT DISTINCT symbol, dt, fetched_at FROM candle_pages)) f
                    ON f.symbol = c.symbol AND f.dt = c.dt AND f.fetched_at = c.fetched_at AND (next_fetch IS NULL OR next_fetch > run_at)
                  WHERE minute >= CAST(c.dt AS TIMESTAMP) AND minute < CAST(c.dt AS TIMESTAMP) + INTERVAL 1 DAY
                  GROUP BY run_at, c.dt, c.symbol) m
            LEFT JOIN (SELECT snapshot_date, count(*) AS symbols FROM traded_listings GROUP BY snapshot_date) r ON r.snapshot_date = m.dt
            GROUP BY m.run_at, m.dt, r.symbols))
