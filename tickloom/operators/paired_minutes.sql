-- Raw candles paired with raw stream bars per symbol-minute, without the stream's newest minute.
SELECT b.symbol, b.minute, b.trades AS batch_trades, s.trades AS stream_trades,
       b.volume AS batch_volume, s.volume AS stream_volume, b.open AS batch_open, s.open AS stream_open,
       b.close AS batch_close, s.close AS stream_close, b.taker_base AS batch_taker_base,
       s.taker_base AS stream_taker_base, s.trades - b.trades AS trade_count_diff,
       CAST(s.volume - b.volume AS DECIMAL(38, 12)) AS volume_diff,
       CASE WHEN b.volume > 0 THEN abs(CAST(s.volume - b.volume AS DOUBLE)) / CAST(b.volume AS DOUBLE) END AS volume_diff_pct,
       CASE WHEN b.trades > 0 THEN abs(s.trades - b.trades) / CAST(b.trades AS DOUBLE) END AS trade_diff_pct,
       b.open = s.open AS open_matches, b.close = s.close AS close_matches
FROM raw_candles b
JOIN (SELECT * FROM raw_stream_bars WHERE minute <> (SELECT max(minute) FROM raw_stream_bars)) s
  ON s.symbol = b.symbol AND s.minute = b.minute
