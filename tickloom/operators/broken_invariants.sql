-- Raw candles breaking named price and size invariants.
SELECT symbol, minute, predicate FROM (
  SELECT symbol, minute, unnest([
    CASE WHEN NOT (high >= low) THEN 'high_ge_low' END, CASE WHEN NOT (high >= open) THEN 'high_ge_open' END,
    CASE WHEN NOT (high >= close) THEN 'high_ge_close' END, CASE WHEN NOT (low <= open) THEN 'low_le_open' END,
    CASE WHEN NOT (low <= close) THEN 'low_le_close' END, CASE WHEN NOT (open > 0) THEN 'open_positive' END,
    CASE WHEN NOT (close > 0) THEN 'close_positive' END, CASE WHEN NOT (volume >= 0) THEN 'volume_nonneg' END,
    CASE WHEN NOT (trades >= 0) THEN 'trades_nonneg' END]) AS predicate
  FROM raw_candles)
WHERE predicate IS NOT NULL
