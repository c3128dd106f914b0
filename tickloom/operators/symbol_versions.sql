-- Type 2 versions of each universe symbol over its daily snapshots.
SELECT symbol, CAST(snapshot_date AS TIMESTAMP) AS valid_from,
       CAST(lead(snapshot_date) OVER (PARTITION BY symbol ORDER BY snapshot_date) AS TIMESTAMP) AS valid_to,
       status, tick_size, step_size, min_notional, spot_trading_allowed, margin_trading_allowed, base_asset, quote_asset, min_qty, max_qty
FROM (SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w OR tick_size IS DISTINCT FROM lag(tick_size) OVER w
             OR step_size IS DISTINCT FROM lag(step_size) OVER w OR min_notional IS DISTINCT FROM lag(min_notional) OVER w
             OR spot_trading_allowed IS DISTINCT FROM lag(spot_trading_allowed) OVER w
             OR margin_trading_allowed IS DISTINCT FROM lag(margin_trading_allowed) OVER w AS opens
      FROM daily_snapshots WINDOW w AS (PARTITION BY symbol ORDER BY snapshot_date))
WHERE opens
