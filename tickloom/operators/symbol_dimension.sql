-- Versions with surrogate keys, and lifetime activity on the current ones.
SELECT v.*, md5(v.symbol) AS symbol_key, md5(v.symbol || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S')) AS symbol_version_key,
       CASE WHEN is_current THEN first_seen_date END AS first_seen_date, CASE WHEN is_current THEN last_seen_date END AS last_seen_date,
       CASE WHEN is_current THEN days_observed END AS days_observed, CASE WHEN is_current THEN lifetime_trades END AS lifetime_trades,
       CASE WHEN is_current THEN lifetime_quote_volume END AS lifetime_quote_volume,
       CASE WHEN is_current THEN last_seen_date < (SELECT max(dt) FROM raw_candles) END AS is_stale
FROM backdated_versions v LEFT JOIN activity_by_symbol a ON a.symbol = v.symbol
