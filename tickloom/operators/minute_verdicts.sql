-- Verdict per reconciled minute.
SELECT *, CASE WHEN stream_trades = batch_trades AND open_matches AND close_matches THEN 'exact'
               WHEN NOT open_matches OR NOT close_matches THEN 'boundary_mismatch'
               WHEN stream_trades < batch_trades THEN 'stream_missed_trades'
               WHEN stream_trades > batch_trades THEN 'stream_double_counted'
               ELSE 'volume_only' END AS verdict
FROM paired_minutes
