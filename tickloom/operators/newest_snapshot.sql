-- Snapshot rows of the newest snapshot date.
SELECT snapshot_date, symbol, status, quote_asset, tick_size, spot_trading_allowed
FROM daily_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM daily_snapshots)
