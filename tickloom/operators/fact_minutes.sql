-- Raw candles with keys, measures and the symbol version valid at their minute.
SELECT d.symbol_key, d.symbol_version_key, k.date_key, k.minute_key, r.symbol, r.minute, r.open, r.high, r.low, r.close, r.volume,
       r.quote_volume, r.trades, r.taker_base, r.taker_quote, m.vwap, m.taker_buy_ratio, m.change_abs, m.change_pct, m.range_abs,
       m.is_empty_minute, TIMESTAMP '2026-09-20 10:00:00' AS loaded_at
FROM raw_candles r
JOIN candle_keys k ON k.symbol = r.symbol AND k.minute = r.minute
JOIN candle_ratios m ON m.symbol = r.symbol AND m.minute = r.minute
JOIN symbol_dimension d ON d.symbol = r.symbol AND r.minute >= d.valid_from AND (d.valid_to IS NULL OR r.minute < d.valid_to)
