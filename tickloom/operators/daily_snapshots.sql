-- Every snapshot date x universe symbol; a symbol without a listing that day is DELISTED.
SELECT d.snapshot_date, u.symbol, CASE WHEN l.symbol IS NULL THEN 'DELISTED' ELSE l.status END AS status,
       l.base_asset, l.quote_asset, l.base_precision, l.quote_precision, l.spot_trading_allowed,
       l.margin_trading_allowed, l.tick_size, l.min_price, l.max_price, l.step_size, l.min_qty, l.max_qty,
       l.min_notional, l.max_notional
FROM (SELECT DISTINCT snapshot_date FROM instrument_responses) d
CROSS JOIN universe u
LEFT JOIN listings l ON l.snapshot_date = d.snapshot_date AND l.symbol = u.symbol
