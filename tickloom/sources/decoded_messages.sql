-- Every distinct message with its validity and decoded trade fields.
SELECT kafka_partition, kafka_offset, msg_key, body, arrived_at,
       coalesce(json_type(pl, '$.s') = 'VARCHAR' AND length(pl ->> 's') > 0
                AND json_type(pl, '$.p') = 'VARCHAR' AND TRY_CAST(pl ->> 'p' AS DECIMAL(18, 8)) IS NOT NULL
                AND json_type(pl, '$.q') = 'VARCHAR' AND TRY_CAST(pl ->> 'q' AS DECIMAL(19, 8)) IS NOT NULL
                AND json_type(pl, '$.T') IN ('UBIGINT', 'BIGINT')
                AND json_type(pl, '$.t') IN ('UBIGINT', 'BIGINT')
                AND json_type(pl, '$.m') = 'BOOLEAN', false) AS valid,
       pl ->> 's' AS symbol,
       TRY_CAST(pl ->> 'p' AS DECIMAL(18, 8)) AS price,
       TRY_CAST(pl ->> 'q' AS DECIMAL(19, 8)) AS qty,
       pl ->> 'T' AS t_text, pl ->> 't' AS id_text, pl ->> 'm' AS m_text
FROM messages
