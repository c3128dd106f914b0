-- Trades with their one-minute and one-hour windows and the running watermark in arrival order.
SELECT *, date_trunc('minute', event_ts) AS minute, date_trunc('hour', event_ts) AS hour,
       max(event_ts) OVER (ORDER BY arrived_at, kafka_partition, kafka_offset
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS watermark
FROM trades
