-- Candles whose taker buy ratio lies outside 0 to 1.
SELECT symbol, minute, taker_buy_ratio FROM candle_ratios
WHERE taker_buy_ratio IS NOT NULL AND NOT (taker_buy_ratio BETWEEN 0 AND 1)
