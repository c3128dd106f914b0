-- Per symbol the trades of the 24 hours before the newest one, each trade id once.
SELECT symbol, max(price) FILTER (WHERE rn_first = 1) AS open_price, max(price) FILTER (WHERE rn_last = 1) AS last_price,
       max(event_ts) AS last_trade_at, max(price) AS high, min(price) AS low,
       CAST(sum(qty) AS DECIMAL(38, 12)) AS volume, CAST(sum(price * qty) AS DECIMAL(38, 16)) AS quote_volume, count(*) AS trades,
       CASE WHEN max(price) FILTER (WHERE rn_first = 1) > 0
            THEN CAST(max(price) FILTER (WHERE rn_last = 1) AS DOUBLE) / CAST(max(price) FILTER (WHERE rn_first = 1) AS DOUBLE) - 1 END AS change_pct
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_ts, trade_id) AS rn_first,
             row_number() OVER (PARTITION BY symbol ORDER BY event_ts DESC, trade_id DESC) AS rn_last
      FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY arrived_at, kafka_partition, kafka_offset) AS copy FROM trades)
      WHERE copy = 1 AND event_ts > (SELECT max(event_ts) FROM trades) - INTERVAL 24 HOUR)
GROUP BY symbol
