-- Consumed, late and malformed messages and bars written.
SELECT (SELECT count(*) FROM trades) - (SELECT count(*) FROM late_trades) AS consumed,
       (SELECT count(*) FROM late_trades) AS late,
       (SELECT count(*) FROM malformed) AS malformed,
       (SELECT count(*) FROM closed_bars) AS windows_written
