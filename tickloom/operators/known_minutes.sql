-- Candles fetched and bars closed until 2026-09-20 09:30, the candle where a minute has both.
SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, minute ORDER BY source) AS rn
      FROM (SELECT symbol, minute, 'official' AS source, CAST(open AS DECIMAL(38, 12)) AS open, CAST(high AS DECIMAL(38, 12)) AS high,
                   CAST(low AS DECIMAL(38, 12)) AS low, CAST(close AS DECIMAL(38, 12)) AS close, CAST(volume AS DECIMAL(38, 12)) AS volume,
                   CAST(quote_volume AS DECIMAL(38, 12)) AS quote_volume, CAST(trades AS BIGINT) AS trades
            FROM (SELECT *, row_number() OVER (PARTITION BY symbol, open_time ORDER BY page, pos) AS first
                  FROM (SELECT *, rank() OVER (PARTITION BY symbol, dt ORDER BY fetched_at DESC) AS age
                        FROM page_candles WHERE fetched_at <= TIMESTAMP '2026-09-20 09:30:00')
                  WHERE age = 1 AND minute >= CAST(dt AS TIMESTAMP) AND minute < CAST(dt AS TIMESTAMP) + INTERVAL 1 DAY)
            WHERE first = 1
            UNION ALL
            SELECT symbol, minute, 'stream', arg_min(price, (arrived_at, kafka_partition, kafka_offset)), max(price), min(price),
                   arg_max(price, (arrived_at, kafka_partition, kafka_offset)), sum(qty), CAST(sum(price * qty) AS DECIMAL(38, 12)), count(*)
            FROM ordered_trades
            WHERE arrived_at <= TIMESTAMP '2026-09-20 09:30:00' AND minute + INTERVAL 65 SECOND > watermark
              AND minute + INTERVAL 65 SECOND <= (SELECT max(event_ts) FROM trades WHERE arrived_at <= TIMESTAMP '2026-09-20 09:30:00')
            GROUP BY symbol, minute))
WHERE rn = 1
