-- Universe symbols with their status on the newest snapshot date and whether they are active.
SELECT u.symbol, l.status, coalesce(l.status = 'TRADING' AND l.spot_trading_allowed, false) AS active
FROM universe u
LEFT JOIN (SELECT * FROM listings WHERE snapshot_date = (SELECT max(snapshot_date) FROM listings)) l
  ON l.symbol = u.symbol
