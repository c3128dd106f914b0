-- Daily snapshot rows whose quote asset is not USDX.
SELECT snapshot_date, symbol, quote_asset FROM daily_snapshots WHERE quote_asset IS NOT NULL AND quote_asset <> 'USDX'
