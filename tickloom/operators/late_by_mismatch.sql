-- Late trades set aside for each non-exact reconciled minute.
SELECT v.symbol, v.minute, v.verdict, count(l.kafka_offset) AS late_trades,
       CAST(coalesce(sum(l.qty), 0) AS DECIMAL(38, 12)) AS late_qty
FROM minute_verdicts v LEFT JOIN late_trades l ON l.symbol = v.symbol AND l.minute = v.minute
WHERE v.verdict <> 'exact'
GROUP BY v.symbol, v.minute, v.verdict
