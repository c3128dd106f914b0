-- Trades carried by two or more distinct messages.
SELECT symbol, trade_id, count(*) AS copies, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       count(DISTINCT (price, qty, event_ts, is_buyer_maker)) = 1 AS same_content
FROM trades GROUP BY symbol, trade_id HAVING count(*) > 1
