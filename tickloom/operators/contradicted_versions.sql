-- Per version its trades and those off its price step, off its size step or made while it was not open.
-- Multiples are tested on whole numbers of 10^-12.
SELECT v.symbol, v.valid_from, any_value(v.status) AS status, count(t.trade_id) AS trades,
       count(*) FILTER (WHERE off_tick) AS off_tick, count(*) FILTER (WHERE off_step) AS off_step, count(*) FILTER (WHERE not_open) AS not_open,
       min(t.event_ts) FILTER (WHERE off_tick OR off_step OR not_open) AS first_conflict_at
FROM backdated_versions v
LEFT JOIN (SELECT t.symbol, t.trade_id, t.event_ts, o.valid_from,
                  o.tick_size > 0 AND CAST(replace(CAST(CAST(t.price AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT) % CAST(replace(CAST(CAST(o.tick_size AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT) <> 0 AS off_tick,
                  o.step_size > 0 AND CAST(replace(CAST(CAST(t.qty AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT) % CAST(replace(CAST(CAST(o.step_size AS DECIMAL(38, 12)) AS VARCHAR), '.', '') AS HUGEINT) <> 0 AS off_step,
                  (o.status = 'TRADING' AND o.spot_trading_allowed) IS NOT TRUE AS not_open
           FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY arrived_at, kafka_partition, kafka_offset) AS copy FROM trades) t
           JOIN backdated_versions o ON o.symbol = t.symbol AND t.event_ts >= o.valid_from AND (o.valid_to IS NULL OR t.event_ts < o.valid_to)
           WHERE t.copy = 1) t ON t.symbol = v.symbol AND t.valid_from = v.valid_from
GROUP BY v.symbol, v.valid_from
