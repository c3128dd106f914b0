-- Stream bars cast to warehouse types.
SELECT symbol, minute, CAST(minute AS DATE) AS dt, CAST(trades AS INTEGER) AS trades, first_trade_id, last_trade_id,
       CAST(open AS DECIMAL(38, 12)) AS open, CAST(high AS DECIMAL(38, 12)) AS high,
       CAST(low AS DECIMAL(38, 12)) AS low, CAST(close AS DECIMAL(38, 12)) AS close,
       volume, CAST(quote_volume AS DECIMAL(38, 12)) AS quote_volume, taker_base,
       CAST(taker_quote AS DECIMAL(38, 12)) AS taker_quote
FROM closed_bars
