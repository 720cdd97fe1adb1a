SELECT 1 AS attempt, 'created' AS outcome,
       count(ts) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM trades
UNION ALL
SELECT 2, 'exists', count(ts), min(ts), max(ts) FROM trades
UNION ALL
SELECT 3, 'created', count(ts), min(ts), max(ts) FROM trade_feed
