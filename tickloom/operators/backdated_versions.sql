-- Versions whose first one reaches back to 1970.
SELECT * REPLACE (CASE WHEN valid_from = min(valid_from) OVER (PARTITION BY symbol) THEN TIMESTAMP '1970-01-01' ELSE valid_from END AS valid_from),
       valid_to IS NULL AS is_current
FROM symbol_versions
