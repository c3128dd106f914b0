-- Daily market report per symbol.
SELECT symbol, dt, quote_asset, open, high, low, close, volume, quote_volume, trades,
       CASE WHEN before > 0 THEN CAST(close AS DOUBLE) / CAST(before AS DOUBLE) - 1 END AS change_pct, volatility,
       CASE WHEN quote_asset IS NOT NULL AND total <> 0 THEN CAST(quote_volume AS DOUBLE) / CAST(total AS DOUBLE) END AS volume_share,
       CASE WHEN quote_asset IS NOT NULL THEN 1 + above END AS volume_rank
FROM (SELECT d.*, lag(close) OVER (PARTITION BY symbol ORDER BY dt) AS before, sum(quote_volume) OVER (PARTITION BY dt, quote_asset) AS total,
             rank() OVER (PARTITION BY dt, quote_asset ORDER BY quote_volume DESC) - 1 AS above
      FROM (SELECT f.symbol, f.dt, any_value(quote_asset) AS quote_asset, arg_min(open, minute) AS open, max(high) AS high, min(low) AS low,
                   arg_max(close, minute) AS close, CAST(sum(volume) AS DECIMAL(38, 12)) AS volume,
                   CAST(sum(quote_volume) AS DECIMAL(38, 12)) AS quote_volume, CAST(sum(trades) AS BIGINT) AS trades,
                   sqrt(coalesce(sum(CASE WHEN close > 0 AND preceding > 0
                                          THEN power(ln(CAST(close AS DOUBLE) / CAST(preceding AS DOUBLE)), 2) END), 0)) AS volatility
            FROM (SELECT *, CAST(minute AS DATE) AS dt,
                         lag(close) OVER (PARTITION BY symbol, CAST(minute AS DATE) ORDER BY minute) AS preceding FROM fact_minutes) f
            JOIN symbol_dimension d ON d.symbol_version_key = f.symbol_version_key
            GROUP BY f.symbol, f.dt) d)
