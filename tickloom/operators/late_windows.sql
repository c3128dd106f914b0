-- Late trades per symbol and minute with the first-arrived trade that closed the window (event time >= window + 65 s).
SELECT l.symbol, l.minute, count(*) AS late_trades, c.closed_at, c.closing_watermark,
       (epoch_us(c.closing_watermark) - epoch_us(l.minute + INTERVAL 60 SECOND)) / 1e6 AS closed_past_end_s,
       min(l.arrived_at) AS first_late_arrival, max(l.arrived_at) AS last_late_arrival,
       max((epoch_us(l.arrived_at) - epoch_us(l.event_ts)) / 1e6) AS max_lateness_s
FROM (SELECT * FROM ordered_trades WHERE minute + INTERVAL 65 SECOND <= watermark) l
JOIN (SELECT minute, arrived_at AS closed_at, event_ts AS closing_watermark
      FROM (SELECT w.minute, t.arrived_at, t.event_ts,
                   row_number() OVER (PARTITION BY w.minute
                                      ORDER BY t.arrived_at, t.kafka_partition, t.kafka_offset) AS rn
            FROM (SELECT DISTINCT minute FROM ordered_trades WHERE minute + INTERVAL 65 SECOND <= watermark) w
            JOIN ordered_trades t ON t.event_ts >= w.minute + INTERVAL 65 SECOND)
      WHERE rn = 1) c ON c.minute = l.minute
GROUP BY l.symbol, l.minute, c.closed_at, c.closing_watermark
