-- Frames whose body is an object with a "data" object, keyed by data.s when it is a string.
SELECT kafka_partition, kafka_offset,
       CASE WHEN json_type(j, '$.data.s') = 'VARCHAR' THEN j ->> '$.data.s' END AS route_key, body
FROM messages
WHERE json_type(j) = 'OBJECT' AND coalesce(json_type(j, '$.data') = 'OBJECT', false)
