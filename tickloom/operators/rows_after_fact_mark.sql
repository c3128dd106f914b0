-- Raw candles of successfully loaded dates, stamped with their latest load, after the fact's high-water mark.
SELECT r.symbol, r.minute, r.dt, s.loaded_at
FROM raw_candles r
JOIN (SELECT dt, max(loaded_at) AS loaded_at FROM load_history WHERE target = 'klines_1m' AND status = 'success'
      GROUP BY dt) s ON s.dt = r.dt
WHERE (SELECT max(loaded_at) FROM load_history WHERE target = 'fact_ohlcv_1m' AND status = 'success') IS NULL
   OR s.loaded_at > (SELECT max(loaded_at) FROM load_history WHERE target = 'fact_ohlcv_1m' AND status = 'success')
