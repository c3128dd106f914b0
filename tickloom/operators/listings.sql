-- Daily listings: per (snapshot_date, symbol) the row of the latest fetch, ties to the greatest response.
SELECT * EXCLUDE (rn, response_id, fetched_at)
FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date, symbol ORDER BY fetched_at DESC, response_id DESC) AS rn
      FROM instrument_rows)
WHERE rn = 1
