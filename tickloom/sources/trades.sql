-- Valid trades, one row per distinct message.
SELECT kafka_partition, kafka_offset, symbol, price, qty,
       make_timestamp(CAST(t_text AS BIGINT) * 1000) AS event_ts,
       CAST(id_text AS BIGINT) AS trade_id, CAST(m_text AS BOOLEAN) AS is_buyer_maker, arrived_at
FROM decoded_messages WHERE valid
