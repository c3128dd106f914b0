-- One-hour bars of all trades; open, close and trade ids in arrival order.
SELECT symbol, hour AS minute,
       max(price) FILTER (WHERE rn_first = 1) AS open, max(price) AS high, min(price) AS low,
       max(price) FILTER (WHERE rn_last = 1) AS close,
       CAST(sum(qty) AS DECIMAL(38, 12)) AS volume, CAST(sum(price * qty) AS DECIMAL(38, 16)) AS quote_volume,
       count(*) AS trades,
       CAST(coalesce(sum(qty) FILTER (WHERE NOT is_buyer_maker), 0) AS DECIMAL(38, 12)) AS taker_base,
       CAST(coalesce(sum(price * qty) FILTER (WHERE NOT is_buyer_maker), 0) AS DECIMAL(38, 16)) AS taker_quote,
       max(trade_id) FILTER (WHERE rn_first = 1) AS first_trade_id,
       max(trade_id) FILTER (WHERE rn_last = 1) AS last_trade_id
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, hour ORDER BY arrived_at, kafka_partition, kafka_offset) AS rn_first,
             row_number() OVER (PARTITION BY symbol, hour ORDER BY arrived_at DESC, kafka_partition DESC, kafka_offset DESC) AS rn_last
      FROM ordered_trades)
GROUP BY symbol, hour
