-- Minutes per symbol and verdict.
SELECT symbol, verdict, count(*) AS minutes FROM minute_verdicts GROUP BY symbol, verdict
