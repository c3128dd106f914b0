-- Pass or fail each date at 99 % of expected minutes.
SELECT dt, count(*) FILTER (WHERE damaged) = 0 AS passed, count(*) FILTER (WHERE rows > 0) AS symbols,
       CAST(sum(rows) AS BIGINT) AS rows,
       coalesce(list_sort(list(symbol) FILTER (WHERE damaged)), []) AS damaged
FROM (SELECT *, expected > 0 AND rows * 100 < expected * 99 AS damaged FROM day_summary)
GROUP BY dt HAVING max(expected) > 0
