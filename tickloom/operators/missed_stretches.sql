-- Runs of traded minutes without a stream bar, with the heartbeat readings during them.
SELECT g.*, (SELECT count(*) FROM reading_status h WHERE h.checked_at >= gap_start AND h.checked_at < gap_end + INTERVAL 6 MINUTE) AS readings,
       coalesce((SELECT list_sort(list(DISTINCT service)) FROM reading_status h
                 WHERE h.checked_at >= gap_start AND h.checked_at < gap_end + INTERVAL 6 MINUTE AND status <> 'ok'), []) AS failing_services
FROM (SELECT symbol, min(minute) AS gap_start, max(minute) AS gap_end, count(*) AS minutes_missing, CAST(sum(trades) AS BIGINT) AS trades_missed,
             count(*) FILTER (WHERE minute NOT IN (SELECT minute FROM closed_bars)) AS feed_silent_minutes
      FROM (SELECT r.symbol, r.minute, r.trades, b.symbol AS captured,
                   row_number() OVER (PARTITION BY r.symbol ORDER BY r.minute)
                   - row_number() OVER (PARTITION BY r.symbol, b.symbol IS NULL ORDER BY r.minute) AS island
            FROM raw_candles r LEFT JOIN closed_bars b ON b.symbol = r.symbol AND b.minute = r.minute
            WHERE r.trades > 0 AND r.minute < (SELECT max(minute) FROM closed_bars))
      WHERE captured IS NULL GROUP BY symbol, island) g
