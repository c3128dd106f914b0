-- Every known pair with the first reason against tracking it and its place by volume among those without one.
SELECT symbol, tracked, quote_volume_24h, volume_rank,
       CASE WHEN reason IS NOT NULL THEN reason WHEN volume_rank <= 20 THEN 'chosen' ELSE 'outranked' END AS outcome
FROM (SELECT *, CASE WHEN reason IS NULL THEN count(*) FILTER (WHERE reason IS NULL) OVER (ORDER BY quote_volume_24h DESC, symbol) END AS volume_rank
      FROM (SELECT s.symbol, s.symbol IN (SELECT symbol FROM universe) AS tracked,
                   CAST(coalesce(t.quote_volume, 0) AS DECIMAL(38, 16)) AS quote_volume_24h,
                   CASE WHEN (l.status = 'TRADING' AND l.spot_trading_allowed) IS NOT TRUE THEN 'not_trading'
                        WHEN (l.quote_asset = 'USDX') IS NOT TRUE THEN 'other_quote'
                        WHEN NOT EXISTS (SELECT 1 FROM listings o WHERE o.symbol = s.symbol
                                         AND o.snapshot_date = (SELECT min(snapshot_date) FROM listings)) THEN 'too_new'
                        WHEN (SELECT max(price) < 1.01 * min(price) FROM trades p WHERE p.symbol = s.symbol) THEN 'pegged' END AS reason
            FROM (SELECT symbol FROM listings WHERE snapshot_date = (SELECT max(snapshot_date) FROM listings)
                  UNION SELECT symbol FROM universe UNION SELECT symbol FROM ticker_24h) s
            LEFT JOIN (SELECT * FROM listings WHERE snapshot_date = (SELECT max(snapshot_date) FROM listings)) l ON l.symbol = s.symbol
            LEFT JOIN ticker_24h t ON t.symbol = s.symbol))
