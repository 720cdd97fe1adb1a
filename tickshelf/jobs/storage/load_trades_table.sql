SELECT *, date_trunc('month', ts)::TIMESTAMP AS partition_start
FROM trades
WHERE ts IS NOT NULL
