-- Raw candles: clean candles as exact decimals.
SELECT symbol, minute, dt, CAST(trades AS INTEGER) AS trades,
       CAST(open AS DECIMAL(38, 12)) AS open, CAST(high AS DECIMAL(38, 12)) AS high,
       CAST(low AS DECIMAL(38, 12)) AS low, CAST(close AS DECIMAL(38, 12)) AS close,
       CAST(volume AS DECIMAL(38, 12)) AS volume, CAST(quote_volume AS DECIMAL(38, 12)) AS quote_volume,
       CAST(taker_base AS DECIMAL(38, 12)) AS taker_base, CAST(taker_quote AS DECIMAL(38, 12)) AS taker_quote
FROM clean_candles
