SELECT DISTINCT *, date_trunc('month', ts)::TIMESTAMP AS partition_start
FROM quotes
WHERE ts IS NOT NULL
