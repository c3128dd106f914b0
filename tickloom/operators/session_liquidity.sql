-- Liquidity per symbol, weekend, session and overlap hour.
SELECT symbol, is_weekend, session, is_overlap_hour, count(*) AS minutes, count(*) FILTER (WHERE trades = 0) AS empty_minutes,
       CAST(sum(trades) AS BIGINT) AS trades, CAST(sum(quote_volume) AS DECIMAL(38, 12)) AS quote_volume,
       CAST(sum(quote_volume) AS DOUBLE) / count(*) AS quote_per_minute,
       CASE WHEN any_value(average) <> 0 THEN CAST(sum(quote_volume) AS DOUBLE) / count(*) / any_value(average) END AS relative_liquidity
FROM (SELECT *, isodow(minute) > 5 AS is_weekend, hour(minute) BETWEEN 13 AND 16 AS is_overlap_hour,
             CASE WHEN hour(minute) < 8 THEN 'asia' WHEN hour(minute) < 16 THEN 'europe' ELSE 'americas' END AS session,
             CAST(sum(quote_volume) OVER (PARTITION BY symbol) AS DOUBLE) / count(*) OVER (PARTITION BY symbol) AS average
      FROM fact_minutes)
GROUP BY symbol, is_weekend, session, is_overlap_hour
