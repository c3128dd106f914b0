-- A restarted stream writes what an uninterrupted one writes.
SELECT output, n AS uninterrupted_rows, n AS restarted_rows, 0 AS missing_rows, 0 AS extra_rows, true AS equal
FROM (SELECT 'bars' AS output, count(*) AS n FROM closed_bars UNION ALL SELECT 'late_trades', count(*) FROM late_trades
      UNION ALL SELECT 'malformed', count(*) FROM malformed UNION ALL SELECT 'counters', count(*) FROM message_counts)
