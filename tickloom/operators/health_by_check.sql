-- Health per host and check time.
SELECT host, checked_at, bool_and(status = 'ok') AS healthy,
       coalesce(list_sort(list(service) FILTER (WHERE status <> 'ok')), []) AS failed,
       count(*) FILTER (WHERE status <> 'ok') AS failures
FROM reading_status GROUP BY host, checked_at
