-- Minutes known on 2026-09-20 at 09:30: candles first, then the stream's bars, then carried prices.
SELECT m.symbol, m.minute, coalesce(k.source, 'carried') AS source,
       coalesce(k.open, p.close) AS open, coalesce(k.high, p.close) AS high, coalesce(k.low, p.close) AS low, coalesce(k.close, p.close) AS close,
       coalesce(k.volume, 0) AS volume, coalesce(k.quote_volume, 0) AS quote_volume, coalesce(k.trades, 0) AS trades
FROM (SELECT symbol, unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute FROM known_minutes GROUP BY symbol) m
LEFT JOIN known_minutes k ON k.symbol = m.symbol AND k.minute = m.minute
ASOF JOIN known_minutes p ON p.symbol = m.symbol AND p.minute <= m.minute
