SELECT unit, date_trunc(unit, ts)::TIMESTAMP AS partition_start,
       count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT unnest(['hour', 'day', 'week', 'month', 'year']) AS unit, ts FROM trades)
WHERE ts IS NOT NULL
GROUP BY ALL
