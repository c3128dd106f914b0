-- Universe symbols that a day's listing shows as trading with spot allowed.
SELECT l.snapshot_date, l.symbol FROM listings l JOIN universe u ON u.symbol = l.symbol
WHERE l.status = 'TRADING' AND l.spot_trading_allowed
