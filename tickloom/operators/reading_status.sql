-- Status of every heartbeat reading against its service's policy.
SELECT host, service, checked_at, status, age_s, counter,
       CASE WHEN status = 'ok' AND prev IS NOT NULL THEN counter - prev END AS delta
FROM (
  SELECT *, CASE WHEN NOT readable THEN 'unreadable' WHEN age_s > stale_s THEN 'stale'
                 WHEN require_progress AND prev IS NOT NULL AND counter <= prev THEN 'stalled' ELSE 'ok' END AS status
  FROM (
    SELECT *, lag(counter) OVER (PARTITION BY host, service ORDER BY checked_at) AS prev,
           CASE WHEN readable THEN epoch_us(checked_at) / 1e6 - beat END AS age_s
    FROM (
      SELECT h.host, h.service, h.checked_at, p.stale_s, p.require_progress,
             coalesce(len(tok) = 2 AND regexp_full_match(tok[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                      AND regexp_full_match(tok[2], '[+-]?[0-9]+'), false) AS readable,
             CASE WHEN len(tok) = 2 AND regexp_full_match(tok[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                       AND regexp_full_match(tok[2], '[+-]?[0-9]+') THEN CAST(tok[1] AS DOUBLE) END AS beat,
             CASE WHEN len(tok) = 2 AND regexp_full_match(tok[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                       AND regexp_full_match(tok[2], '[+-]?[0-9]+') THEN CAST(tok[2] AS BIGINT) END AS counter
      FROM (SELECT DISTINCT host, service, checked_at, body,
                   CASE WHEN trim(regexp_replace(coalesce(body, ''), '\s+', ' ', 'g')) = '' THEN []
                        ELSE string_split(trim(regexp_replace(body, '\s+', ' ', 'g')), ' ') END AS tok
            FROM heartbeat_log) h
      JOIN health_policy p ON p.service = h.service)))
