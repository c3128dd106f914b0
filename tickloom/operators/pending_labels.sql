-- Each clean-candle date labelled loaded, pending or incomplete.
SELECT dt, symbols,
       CASE WHEN dt IN (SELECT dt FROM load_history WHERE target = 'klines_1m' AND status = 'success') THEN 'loaded'
            WHEN symbols = (SELECT count(DISTINCT symbol) FROM clean_candles) THEN 'pending'
            ELSE 'incomplete' END AS label
FROM (SELECT dt, count(DISTINCT symbol) AS symbols FROM clean_candles GROUP BY dt)
