-- Bars with late trades added and repeated ones counted once, judged against the candles beside the stream's bars.
SELECT c.symbol, c.minute, c.trades AS batch_trades, s.stream_trades, r.trades AS restated_trades, r.open AS restated_open,
       r.close AS restated_close, r.volume AS restated_volume, s.verdict AS verdict_before,
       CASE WHEN r.open <> c.open OR r.close <> c.close THEN 'boundary_mismatch' WHEN r.trades < c.trades THEN 'stream_missed_trades'
            WHEN r.trades > c.trades THEN 'stream_double_counted' ELSE 'exact' END AS verdict_after
FROM raw_candles c
JOIN (SELECT symbol, date_trunc('minute', event_ts) AS minute, CAST(count(*) AS INTEGER) AS trades, CAST(sum(qty) AS DECIMAL(38, 12)) AS volume,
             CAST(arg_min(price, (event_ts, trade_id)) AS DECIMAL(38, 12)) AS open, CAST(arg_max(price, (event_ts, trade_id)) AS DECIMAL(38, 12)) AS close
      FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY arrived_at, kafka_partition, kafka_offset) AS copy FROM trades)
      WHERE copy = 1 GROUP BY ALL) r ON r.symbol = c.symbol AND r.minute = c.minute
LEFT JOIN minute_verdicts s ON s.symbol = c.symbol AND s.minute = c.minute
WHERE c.minute < (SELECT max(minute) FROM closed_bars)
