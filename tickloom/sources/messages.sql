-- Distinct messages of the trade topic (a message landed twice counts once), with the payload:
-- the value under "data" when the body is an object with that key, else the body itself.
SELECT kafka_partition, kafka_offset, msg_key, body, arrived_at,
       CASE WHEN json_type(j) = 'OBJECT' AND json_exists(j, '$.data') THEN json_extract(j, '$.data') ELSE j END AS pl,
       j
FROM (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
      FROM (SELECT DISTINCT kafka_partition, kafka_offset, msg_key, body, arrived_at FROM trade_messages))
