-- Lifetime activity per symbol of the raw candles.
SELECT symbol, min(dt) AS first_seen_date, max(dt) AS last_seen_date, count(DISTINCT dt) AS days_observed,
       CAST(sum(trades) AS BIGINT) AS lifetime_trades,
       CAST(sum(quote_volume) AS DECIMAL(38, 12)) AS lifetime_quote_volume
FROM raw_candles GROUP BY symbol
