-- Late count and exact maximum lateness per symbol (quantiles are checked by rank, not by SQL).
SELECT symbol, count(*) AS late_count, max(lateness_s) AS max_lateness_s FROM late_trades GROUP BY symbol
