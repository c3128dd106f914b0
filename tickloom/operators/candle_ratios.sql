-- Derived per-candle measures of the raw candles.
SELECT symbol, minute,
       CASE WHEN volume > 0 THEN CAST(quote_volume AS DOUBLE) / CAST(volume AS DOUBLE) END AS vwap,
       CASE WHEN volume > 0 THEN CAST(taker_base AS DOUBLE) / CAST(volume AS DOUBLE) END AS taker_buy_ratio,
       CAST(close - open AS DECIMAL(38, 12)) AS change_abs,
       CASE WHEN open > 0 THEN CAST(close - open AS DOUBLE) / CAST(open AS DOUBLE) END AS change_pct,
       CAST(high - low AS DECIMAL(38, 12)) AS range_abs,
       trades = 0 AS is_empty_minute
FROM raw_candles
