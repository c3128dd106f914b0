-- Share of batch minutes per day and symbol captured by the stream.
SELECT b.dt, b.symbol, b.n AS minutes_available, coalesce(s.n, 0) AS minutes_captured,
       b.n - coalesce(s.n, 0) AS minutes_missing,
       CAST(CAST((20000 * coalesce(s.n, 0) + b.n) // (2 * b.n) AS DECIMAL(18, 0)) * CAST(0.01 AS DECIMAL(3, 2))
            AS DECIMAL(10, 2)) AS coverage_pct
FROM (SELECT dt, symbol, count(*) AS n FROM raw_candles GROUP BY dt, symbol) b
LEFT JOIN (SELECT CAST(minute AS DATE) AS dt, symbol, count(*) AS n FROM closed_bars GROUP BY 1, 2) s
  ON s.dt = b.dt AND s.symbol = b.symbol
